"""Shared fixtures: one local Spark session, the test tables, DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime, timezone

import duckdb
import pandas as pd
import pytest

from crewflow.session import build_session
from crewflow.sources.tables import SCHEMAS, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "crewflow-tests", master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crewflow-tests-"))
    yield session


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each dispatch table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = table_path(folder, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(records: list[tuple]) -> list[tuple]:
    normed = [tuple(_norm(v) for v in r) for r in records]
    return sorted(normed, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in columns], rel.columns
    return rows_of(rel.fetchall())


def assert_same(actual: list[tuple], expected: list[tuple]):
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert a == e, (a, e)


def frame(spark, rows: list[tuple], table: str):
    """A DataFrame of hand-written rows with the declared schema of ``table``."""
    return spark.createDataFrame(rows, SCHEMAS[table])


def ts(text: str) -> datetime:
    """A UTC timestamp from ``YYYY-MM-DD HH:MM[:SS[.ffffff]]``."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


# Hand-written dispatch rows. Times are on 2024-01-15 UTC and the board
# clock for them is 12:00:00.
CLOCK = ts("2024-01-15 12:00:00")

TECHNICIAN_ROWS = [
    (1, "Ana", "north", "hvac,plumbing", 10),
    (2, "Ben", "south", "electrical, fiber", 20),
    (3, "Cy", "south", "fiber,hvac", 30),
    (4, "Dee", "east", "Roofing", 40),
    (5, "Eli", "west", "solar,solar,", 50),
    (6, "Ana", "west", "", 60),
]

JOB_ROWS = [
    (1, "Acme", "south", "hvac", "pending", None, ts("2024-01-15 12:30:00"), 1),
    (2, "Birch", "north", "hvac", "pending", None, ts("2024-01-15 12:30:00.001"), 2),
    (3, "Cedar", "south", "fiber", "pending", None, ts("2024-01-15 09:00:00"), 3),
    (4, "Dogwood", "east", "roofing", "pending", None, None, 4),
    (5, "Elm", "north", "plumb", "pending", None, ts("2024-01-15 13:00:00"), 5),
    (6, "Fir", "north", "hvac,plumbing", "pending", None, ts("2024-01-15 13:00:00"), 6),
    (7, "Gum", "west", "", "pending", None, ts("2024-01-15 13:00:00"), 7),
    (8, "Holly", "west", "solar", "pending", None, ts("2024-01-15 12:00:00"), 8),
    (9, "Ivy", "south", "electrical", "assigned", 2, ts("2024-01-15 12:10:00"), 9),
    (10, "Juniper", "east", "hvac", "cancelled", None, ts("2024-01-15 12:10:00"), 10),
]


@pytest.fixture()
def technicians(spark):
    return frame(spark, TECHNICIAN_ROWS, "technicians")


@pytest.fixture()
def jobs(spark):
    return frame(spark, JOB_ROWS, "jobs")


def commands_of(spark, rows: list[tuple]):
    """Commands ``(seq, job_id, action, technician_id)``; ts is seq seconds after 12:00."""
    from datetime import timedelta

    full = [(seq, CLOCK + timedelta(seconds=seq), job, action, tech) for seq, job, action, tech in rows]
    return frame(spark, full, "commands")
