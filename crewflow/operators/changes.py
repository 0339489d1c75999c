"""The jobs change feed: merging it into the snapshot, time travel, audits.

Each feed row is the full job row after a commit. The newest commit per job
wins by ``(ts, seq)``, so a change that arrives late never overrides a newer
one. The winner per job is a partial ``max`` over a struct, so a job with
many changes costs one row per map task before the shuffle.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewflow.functions import columns as C
from crewflow.operators.ordering import global_rank, neighbour_in_group


DATA_COLUMNS = ["customer_name", "location", "required_skill", "status",
                "assigned_technician_id", "time_window_start"]

# Status moves the documented lifecycle allows (from, to); null is "new job".
ALLOWED_MOVES = [
    ("pending", "assigned"),
    ("assigned", "in_progress"),
    ("in_progress", "completed"),
    ("pending", "cancelled"),
    ("assigned", "cancelled"),
    ("in_progress", "cancelled"),
    (None, "pending"),
]


def latest_changes(changes: DataFrame, until: datetime | None = None) -> DataFrame:
    """Per id, the winning change: ``(id, last_change_seq, <data columns>)``.

    Copies of a change cannot change a maximum, so they need no removal.
    """
    feed = changes
    if until is not None:
        feed = feed.where(F.col("ts") <= F.lit(until))
    image = F.struct("ts", "seq", *DATA_COLUMNS)
    return (feed.groupBy("id").agg(F.max(image).alias("_w"))
            .select("id", F.col("_w.seq").alias("last_change_seq"),
                    *[F.col(f"_w.{c}").alias(c) for c in DATA_COLUMNS]))


def overlay(jobs: DataFrame, latest: DataFrame) -> DataFrame:
    """The snapshot with each id's latest change image in place of its row."""
    snap = jobs.select("id", *[F.col(c).alias(f"_s_{c}") for c in DATA_COLUMNS], "created_seq")
    merged = snap.join(latest, "id", "full")
    changed = F.col("last_change_seq").isNotNull()
    return merged.select(
        "id", *[F.when(changed, F.col(c)).otherwise(F.col(f"_s_{c}")).alias(c) for c in DATA_COLUMNS],
        "created_seq", "last_change_seq")


def merge_job_changes(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """The snapshot with the feed upserted; ``last_change_seq`` marks changed rows."""
    return overlay(jobs, latest_changes(changes))


def jobs_as_of(jobs: DataFrame, changes: DataFrame, as_of: datetime) -> DataFrame:
    """Every job's row as of ``as_of``: changes with ``ts <= as_of`` over the snapshot."""
    return overlay(jobs, latest_changes(changes, as_of)).select("id", *DATA_COLUMNS)


def jobs_history(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version of each job with its period ``[valid_from, valid_to)``.

    States are the snapshot row and then the changes by ts; of changes with
    the same ts the greatest seq counts. Neighbouring states with equal data
    are one version. Versions are ranked once over the whole table in (id, ts)
    order: the number within the job and the next version follow from that rank
    by equi-joins, so a job with very many changes is never sorted in one task.
    """
    data = F.struct(*DATA_COLUMNS).alias("_data")
    snapshot = jobs.select("id", F.lit(None).cast("timestamp").alias("valid_from"),
                           F.lit(None).cast("long").alias("change_seq"), data)
    feed = (changes.groupBy("id", F.col("ts").alias("valid_from"))
            .agg(F.max(F.struct("seq", *DATA_COLUMNS)).alias("_c"))
            .select("id", "valid_from", F.col("_c.seq").alias("change_seq"),
                    F.struct(*[F.col(f"_c.{c}").alias(c) for c in DATA_COLUMNS]).alias("_data")))
    states = neighbour_in_group(snapshot.unionByName(feed), ["id"], ["valid_from"], "_data", "_before")
    begins = states.where(F.col("_before").isNull() | ~F.col("_data").eqNullSafe(F.col("_before")))
    versions = global_rank(begins.drop("_before"), ["id", "valid_from"], "_rank")
    firsts = versions.groupBy("id").agg(F.min("_rank").alias("_first"))
    # The row that follows in the order ends this version if it is of the same job.
    following = versions.select((F.col("_rank") - 1).alias("_rank"), F.col("id").alias("_next_id"),
                                F.col("valid_from").alias("_next_from"))
    return (versions.join(firsts, "id").join(following, "_rank", "left")
            .select("id", (F.col("_rank") - F.col("_first") + 1).cast("int").alias("version"), "_data.*",
                    "valid_from", F.when(F.col("_next_id") == F.col("id"), F.col("_next_from")).alias("valid_to"),
                    "change_seq"))


def _allowed(prev, new):
    cond = F.lit(False)
    for a, b in ALLOWED_MOVES:
        left = prev.isNull() if a is None else (prev == a)
        cond = cond | (F.coalesce(left, F.lit(False)) & F.coalesce(new == b, F.lit(False)))
    return cond


def invalid_transitions(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes whose status move the lifecycle does not allow.

    Per id, changes are ordered by ``(ts, seq)``; the first one moves from the
    snapshot status (null for a new id). A change that keeps the status is
    never invalid. The previous change comes from ``neighbour_in_group``,
    which orders the whole feed by (id, ts, seq) across range partitions, so
    a job with a large share of all changes is not sorted in one task.
    """
    feed = (changes.select("seq", "ts", "id", "status").distinct()
            .withColumn("_this", F.struct("seq", "status")))
    snap = jobs.select("id", F.col("status").alias("_snap_status"))
    ordered = (neighbour_in_group(feed, ["id"], ["ts", "seq"], "_this", "_prev")
               .join(snap, "id", "left"))
    prev = F.when(F.col("_prev").isNull(), F.col("_snap_status")).otherwise(F.col("_prev.status"))
    return (ordered.select("seq", "id", prev.alias("from_status"), F.col("status").alias("to_status"))
            .where(~F.col("from_status").eqNullSafe(F.col("to_status"))
                   & ~_allowed(F.col("from_status"), F.col("to_status"))))


def pending_backlog_daily(jobs: DataFrame, changes: DataFrame, first_day: date) -> DataFrame:
    """Pending jobs at the end of each UTC day from the snapshot's day to the last change's.

    Per job and day only the last state is kept, by partial ``max``. The
    snapshot row counts as a state of the first day before all changes, since
    a null time sorts first. A day then adds the jobs that became pending and
    takes away those that ceased to be, so a job costs one row for each day
    on which it changed.
    """
    pending = C.is_pending().cast("int").alias("pending")
    start = F.lit(first_day)
    snapshot = jobs.select("id", start.alias("day"), F.lit(None).cast("timestamp").alias("ts"),
                           F.lit(None).cast("long").alias("seq"), pending)
    feed = changes.select("id", F.greatest(C.utc_date("ts"), start).alias("day"), "ts", "seq", pending)
    states = (snapshot.unionByName(feed).groupBy("id", "day")
              .agg(F.max(F.struct("ts", "seq", "pending"))["pending"].alias("pending")))
    before = F.lag("pending", 1, 0).over(Window.partitionBy("id").orderBy("day"))
    moves = (states.withColumn("change", F.col("pending") - before)
             .groupBy("day").agg(F.sum("change").alias("change")))
    last_day = F.greatest(start, F.coalesce(F.max(C.utc_date("ts")), start))
    days = changes.agg(F.explode(F.sequence(start, last_day)).alias("day"))
    # One row per calendar day is left here.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.join(moves, "day", "left")
            .select("day", F.sum(F.coalesce("change", F.lit(0))).over(so_far).alias("pending_jobs")))
