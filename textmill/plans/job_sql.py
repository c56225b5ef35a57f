"""DuckDB SQL stating what some jobs return, over line tables registered as views by name.

Each ``NAME.sql`` beside the job modules computes the result of the job
``NAME`` straight from the raw lines; it serves as an independent check of
the Spark plans.  A ``{other}`` in a file is replaced by the SQL of
``other.sql`` (a shared fragment or another job).
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
FRAGMENTS = ("packed_record_fields", "console_lines_numbered", "weather_reading_texts", "temperature_readings",
             "accepted_sales", "accepted_customers", "dated_tokens", "timed_requests")


def job_sql(name: str) -> str:
    """The SQL for job ``name``, with ``{other}`` references to fragments and jobs filled in."""
    text = (_HERE / f"{name}.sql").read_text()

    def expand(match: re.Match) -> str:
        ref = match.group(1)
        return job_sql(ref) if (_HERE / f"{ref}.sql").exists() else match.group(0)

    return re.sub(r"\{([a-z_]+)\}", expand, text)


def all_job_sql() -> dict[str, str]:
    """SQL for every job that has a file here."""
    names = sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in FRAGMENTS)
    return {name: job_sql(name) for name in names}
