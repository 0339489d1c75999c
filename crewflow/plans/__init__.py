"""Named jobs over a folder of dispatch tables.

Each job is a function ``(spark, tables_dir) -> DataFrame``: it reads the
tables it needs with their declared schemas, runs the operators with the
job's fixed parameters, writes whatever the job publishes (new table
versions, quarantines, reports) under the session's shared work folder, and
returns the result.

Some jobs come with a ``<name>.sql`` file beside their module: the same
result stated in plain SQL over tables registered as views under their own
names. The tests run that SQL in DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def job_sql(name: str) -> str:
    """The SQL statement of job ``name``, from ``crewflow/plans/<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def sql_job_names() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
