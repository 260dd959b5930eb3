"""Reference SQL for checking the planning queries with an independent engine.

Each ``NAME.sql`` states in plain SQL what the query NAME returns, over views
named after the input tables.  A line ``-- include: FRAGMENT`` is replaced by
the shared common-table-expression chain in ``FRAGMENT.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
FRAGMENTS = {"segment_chain", "opportunity_chain", "forecast_chain", "plan_chain"}
INCLUDE = re.compile(r"^-- include: (\w+)\s*$", re.MULTILINE)


def expand(text: str, folder: Path = HERE) -> str:
    return INCLUDE.sub(lambda m: (folder / f"{m.group(1)}.sql").read_text().strip(), text)


def reference_sql(folders=(HERE,)) -> dict[str, str]:
    """Every reference query in ``folders``, keyed by query name, with fragments expanded."""
    out = {}
    for folder in folders:
        for path in sorted(Path(folder).glob("*.sql")):
            if path.stem in FRAGMENTS:
                continue
            out[path.stem] = expand(path.read_text(), HERE)
    return out
