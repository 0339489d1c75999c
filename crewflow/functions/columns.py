"""Column expressions shared by the operators.

All of them are built from Spark's own SQL functions, so they run inside
whole-stage code generation and, where they compare a bare column with a
literal, reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Job statuses that the lifecycle writes. Stored values are compared with
# these exactly: case and spaces matter, and anything else is "other".
PENDING = "pending"
ASSIGNED = "assigned"
IN_PROGRESS = "in_progress"
COMPLETED = "completed"
CANCELLED = "cancelled"
OPEN_STATUSES = (PENDING, ASSIGNED, IN_PROGRESS)

# Lifecycle actions, matched exactly.
ASSIGN = "assign"
START = "start"
COMPLETE = "complete"
CANCEL = "cancel"
MANUAL_ASSIGN = "manual_assign"
REASSIGN = "reassign"
ACTIONS = (ASSIGN, START, COMPLETE, CANCEL, MANUAL_ASSIGN, REASSIGN)

# Response details of the assign call.
NOT_ASSIGNABLE = "Job not assignable"
NO_MATCH = "No matching technician"

JOB_COLUMNS = ["id", "customer_name", "location", "required_skill", "status",
               "assigned_technician_id", "time_window_start", "created_seq"]
PUBLIC_JOB_COLUMNS = JOB_COLUMNS[:6]
TECHNICIAN_COLUMNS = ["id", "name", "location", "skills", "created_seq"]
PUBLIC_TECHNICIAN_COLUMNS = TECHNICIAN_COLUMNS[:4]

NEAR_MISS_MINUTES = 30

EARTH_RADIUS_KM = 6371.0088


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def equals(c: str | Column, value: str) -> Column:
    """Exact comparison that is false, never null, for a null value."""
    return F.coalesce(col(c) == F.lit(value), F.lit(False))


def is_one_of(c: str | Column, values) -> Column:
    """Exact membership that is false, never null, for a null value."""
    return F.coalesce(col(c).isin(list(values)), F.lit(False))


def is_pending(status: str | Column = "status") -> Column:
    return equals(status, PENDING)


def skill_pieces(skills: str | Column = "skills") -> Column:
    """The skill tokens a technician holds: its skills split at every comma.

    Tokens are neither trimmed nor case-folded and empty tokens are kept, so
    ``""`` holds ``""`` and ``"a, b"`` holds ``" b"``. Null skills give null.
    """
    return F.split(col(skills), ",", -1)


def display_case(text: str | Column) -> Column:
    """Upper-case each letter that starts the text or follows a space.

    Every other character is kept as is, so ``in_progress`` becomes
    ``In_progress`` and ``ASSIGNED`` stays. Null stays null.
    """
    words = F.split(col(text), " ", -1)
    capped = F.transform(
        words, lambda w: F.concat(F.upper(F.left(w, F.lit(1))), F.substr(w, F.lit(2))))
    return F.array_join(capped, " ")


def within_minutes(start: str | Column, as_of: datetime,
                   minutes: int = NEAR_MISS_MINUTES) -> Column:
    """``start <= as_of + minutes``, inclusive to the microsecond.

    The bound is folded into one literal so the comparison keeps a bare
    column and is pushed into the Parquet scan.
    """
    return col(start) <= F.lit(as_of + timedelta(minutes=minutes))


def is_near_miss(as_of: datetime, minutes: int = NEAR_MISS_MINUTES,
                 status: str | Column = "status",
                 start: str | Column = "time_window_start") -> Column:
    """Pending, with a start time, and starting by ``as_of + minutes``.

    Overdue jobs count. A null start time never matches.
    """
    return ((col(status) == F.lit(PENDING)) & col(start).isNotNull()
            & within_minutes(start, as_of, minutes))


def is_usable_position(lat: str | Column = "lat", lon: str | Column = "lon") -> Column:
    """Both coordinates present and inside the valid latitude/longitude range."""
    return (col(lat).isNotNull() & col(lon).isNotNull()
            & col(lat).between(-90.0, 90.0) & col(lon).between(-180.0, 180.0))


def is_null_island(lat: str | Column = "lat", lon: str | Column = "lon") -> Column:
    """Exactly (0, 0): the fix a device reports when it has no fix."""
    return (col(lat) == 0.0) & (col(lon) == 0.0)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two points given in degrees (haversine formula); null if a coordinate is."""
    across = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), F.lit(2.0))
    along = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), F.lit(2.0))
    chord = across + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * along
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def normalized_text(text: str | Column) -> Column:
    """Lower case without leading or trailing Unicode white space.

    ``(?U)`` makes ``\\s`` the Unicode White_Space class, which includes the
    no-break space.
    """
    return F.lower(F.regexp_replace(col(text), r"(?U)^\s+|\s+$", ""))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in fractional minutes."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(60_000_000.0)
