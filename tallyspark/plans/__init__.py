"""End-to-end jobs over a folder of Parquet tables, one function per job.

Every job takes ``(spark, tables_dir)`` - the folder holding ``<table>.parquet`` - plus its own
keyword parameters, and returns a lazy DataFrame. Jobs that write files take the output path
as a parameter. Where a job's result can be stated in SQL, a ``<job>.sql`` file beside its
module states it for DuckDB over the same tables (see :func:`reference_sql`).
"""

from __future__ import annotations

from importlib import resources

_SQL_PACKAGES = ("tallyspark.plans.text", "tallyspark.plans.weather", "tallyspark.plans.stats")


def read_table(spark, tables_dir: str, name: str):
    """The Parquet table ``name`` inside ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def reference_sql() -> dict[str, str]:
    """Job name to DuckDB SQL for every job whose result SQL can state."""
    out: dict[str, str] = {}
    for pkg in _SQL_PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
