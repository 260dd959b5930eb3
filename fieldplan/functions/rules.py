"""Business rule tables compiled into column expressions.

Each table is written out as plain data in the order planners read it and
turned into a ``when`` chain, so the rules stay reviewable as tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldplan.functions.numeric import col

# Quartile band labels.
BELOW, BETWEEN, ABOVE, OUTLIERS = "Below 25th", "Between 25th-75th", "Above 75th", "Outliers"

# Contact policy per tier group.  Weights are listed for sizes
# XLarge, Large, Medium, Small, Outliers; any other size talks 0 and visits 1.
POLICY_WEIGHT_SIZES = ("XLarge", "Large", "Medium", "Small", "Outliers")
TALK_WEIGHTS = {"A": (5, 4, 3, 2, 1), "B": (4, 3, 2, 1, 1), "C": (3, 2, 1, 0, 0)}
VISIT_WEIGHTS = {"A": (12, 9, 6, 3, 3), "B": (8, 6, 4, 2, 2), "C": (4, 3, 2, 1, 1)}
# Frequencies per tier group: visit every N days, educate every N months, sample every N months.
FREQUENCIES = {"A": (30, 12, 8), "B": (45, 12, 8), "C": (60, 12, 12)}
DEFAULT_FREQUENCY = (60, 12, 12)
DEFAULT_TALK_WEIGHT, DEFAULT_VISIT_WEIGHT = 0, 1

# Report reasons, by action text (compared ignoring letter case).
REASON_EDUCATION = "Strategic education priority - High opportunity + Eligible for training"
REASON_FOLLOW_UP = "Tactical visit priority - Urgency-based allocation"
REASON_DEFAULT = "Standard contact"

# Opportunity classification labels; X stands for the line's action kind.
LABEL_DOMINANT = "Maintain — Dominant Category"
LABEL_ESTABLISHED_NONE = "Maintain — Established Category, No Opportunity"
LABEL_ESTABLISHED_GROWTH = "{x} - Growth Opportunity — Established Category"
LABEL_NO_OPPORTUNITY = "Talk — No Opportunity"
LABEL_EMERGING = "{x} - Growth Opportunity — Emerging Category"
LABEL_LOW_PENETRATION = "{x} - Low Penetration Opportunity"
LABEL_NEW_CATEGORY = "{x} - New Category Opportunity — Not Yet Established"
LABEL_INTRODUCTION = "Talk - New Category Opportunity - Introduction"


def tier_group(tier="tier") -> Column:
    """A and B stay themselves; every other tier, NULL included, is C."""
    t = col(tier)
    return F.when(t.isin("A", "B"), t).otherwise(F.lit("C"))


def ladder(group, size, band) -> tuple[Column, Column, Column]:
    """Next (tier group, size, band) target on one axis of the growth ladder."""
    g, s, b = col(group), col(size), col(band)
    top = b == ABOVE
    next_group = (
        F.when(top & (s == "Outliers") & (g == "C"), F.lit("B"))
        .when(top & (s == "Outliers") & (g == "B"), F.lit("A"))
        .otherwise(g)
    )
    next_size = (
        F.when(top & (s == "Small"), F.lit("Medium"))
        .when(top & (s == "Medium"), F.lit("Large"))
        .when(top & s.isin("Large", "XLarge"), F.lit("Outliers"))
        .when(top & (s == "Outliers") & g.isin("C", "B"), F.lit("Small"))
        .otherwise(s)
    )
    next_band = (
        F.when(b == BELOW, F.lit(BETWEEN))
        .when(b == BETWEEN, F.lit(ABOVE))
        .when(top & (s == "Outliers") & (g == "A"), F.lit(ABOVE))
        .when(top, F.lit(BELOW))
        .otherwise(b)
    )
    return next_group, next_size, next_band


def _weight(table: dict, default: int, group: Column, size: Column) -> Column:
    expr = None
    for g, weights in table.items():
        for s, w in zip(POLICY_WEIGHT_SIZES, weights):
            cond = (group == g) & (size == s)
            expr = F.when(cond, F.lit(w)) if expr is None else expr.when(cond, F.lit(w))
    return expr.otherwise(F.lit(default))


def _frequency(index: int, group: Column) -> Column:
    expr = None
    for g, freqs in FREQUENCIES.items():
        expr = F.when(group == g, F.lit(freqs[index])) if expr is None else expr.when(group == g, F.lit(freqs[index]))
    return expr.otherwise(F.lit(DEFAULT_FREQUENCY[index]))


def contact_policy_columns(group="tier_group", size="size") -> dict[str, Column]:
    g, s = col(group), col(size)
    return {
        "talk_weight": _weight(TALK_WEIGHTS, DEFAULT_TALK_WEIGHT, g, s),
        "visit_weight": _weight(VISIT_WEIGHTS, DEFAULT_VISIT_WEIGHT, g, s),
        "visit_every_days": _frequency(0, g),
        "education_every_months": _frequency(1, g),
        "sample_every_months": _frequency(2, g),
    }


def reason(action="action") -> Column:
    a = F.lower(col(action))
    return (
        F.when(a.startswith("education"), F.lit(REASON_EDUCATION))
        .when(a.contains("follow"), F.lit(REASON_FOLLOW_UP))
        .otherwise(F.lit(REASON_DEFAULT))
    )


def action_kind(education_flag="education_flag", sample_flag="sample_flag") -> Column:
    e, s = col(education_flag) == 1, col(sample_flag) == 1
    return (
        F.when(e & s, F.lit("Education + Sample"))
        .when(e, F.lit("Education"))
        .when(s, F.lit("Sample"))
        .otherwise(F.lit("Talk"))
    )


def classification(share, opp, status, kind, dominant=0.50, established=0.10, emerging=0.01) -> Column:
    sh, op, st, x = col(share), col(opp), col(status), col(kind)

    def label(template: str) -> Column:
        head, tail = template.split("{x}")
        return F.concat(F.lit(head), x, F.lit(tail))

    active = F.lower(st) == "active"
    return (
        F.when(sh > dominant, F.lit(LABEL_DOMINANT))
        .when((sh > established) & (op <= 0), F.lit(LABEL_ESTABLISHED_NONE))
        .when(sh > established, label(LABEL_ESTABLISHED_GROWTH))
        .when(op <= 0, F.lit(LABEL_NO_OPPORTUNITY))
        .when(active & (sh >= emerging), label(LABEL_EMERGING))
        .when(active, label(LABEL_LOW_PENETRATION))
        .when((x != "Talk") | (sh >= emerging), label(LABEL_NEW_CATEGORY))
        .otherwise(F.lit(LABEL_INTRODUCTION))
    )
