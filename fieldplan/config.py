"""Planning parameters.

Every threshold, percentile and weight the planning jobs use lives here, so a
run can be re-parameterised without touching operator code.  Defaults are the
values the monthly planning process is calibrated with.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class PlanConfig:
    # Segmentation: trailing window length and percentile cut-offs per tier pool.
    trailing_months: int = 12
    outlier_pct: dict = field(default_factory=lambda: {"AB": 0.95, "C": 0.97})
    size_pcts: dict = field(
        default_factory=lambda: {"AB": (0.33, 0.60, 0.90), "C": (0.30, 0.70)}
    )
    assortment_pct: float = 0.25
    band_pcts: tuple = (0.25, 0.75)
    # Bounded rank error of the opt-in approximate cut-offs, as a fraction of n.
    approx_relative_error: float = 0.001

    # Opportunity sizing.
    average_divisor: int = 12
    lapse_baseline_months: tuple = (15, 5)  # months before the lapse start, inclusive
    prior_year_months: tuple = (24, 13)  # months before T, inclusive
    never_happened_min_peer_share: float = 0.2
    opportunity_decimals: int = 6

    # Forecast.
    horizon: int = 12
    peer_weight: float = 0.5

    # Scoring and allocation.
    planning_offset: int = 12  # months after T that the recommendations plan for
    never_days: int = 365
    days_per_month: int = 30
    education_bonus: float = 40.0
    education_bonus_cap: float = 1.5
    education_min_score: float = 25.0
    education_min_expected_6m: float = 300.0
    education_rate: Decimal = Decimal("0.17")
    visit_growth_floor: float = 0.1
    just_visited_days: int = 14
    eligibility_factor: Decimal = Decimal("0.85")
    sample_cap: int = 14
    sample_months_divisor: int = 6

    # Classification share thresholds.
    dominant_share: float = 0.50
    established_share: float = 0.10
    emerging_share: float = 0.01


DEFAULT_CONFIG = PlanConfig()
