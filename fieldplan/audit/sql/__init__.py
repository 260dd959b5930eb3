"""Reference SQL for the report audits (see ``fieldplan.operators.sql``)."""

from pathlib import Path

AUDIT_SQL_DIR = Path(__file__).parent
