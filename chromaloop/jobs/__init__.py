"""Jobs over a data folder: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds one Parquet dataset per input table (``hic_contacts``,
``pixel_scores``, ``loop_calls``, ``dump_files``, ...).  The jobs only read
the tables they need and hand them to the DataFrame operators; nothing is
collected to the driver.

Next to the jobs, ``sql/<name>.sql`` states in plain SQL what several of them
return, written for DuckDB over the same tables; the test suite runs both and
compares.  :func:`reference_sql` reads one of those files.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The SQL statement of ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all statements under ``sql/``."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
