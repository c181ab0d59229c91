"""Runnable jobs: each reads the named tables of a data folder and returns a DataFrame.

Every job has the signature ``(spark, data_dir, **parameters)``; ``data_dir`` holds
one Parquet file per table (``wos_records.parquet``, ``mag_papers.parquet``, ...).
Parameters have defaults so a job can be run as is; jobs that write files take an
``out`` folder and otherwise use a fresh folder under the session's shared work
folder (see ``scholarspark.session.work_dir``). Reference SQL for jobs whose result
can be stated in SQL lives in ``jobs/sql``, named after the job, over the same tables.
"""

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The reference SQL text stored for a job (DuckDB dialect, tables as views)."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
