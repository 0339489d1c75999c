"""Structured Streaming forms of the dispatch jobs.

Each ``start_*`` function reads one log as a stream from a tables folder,
writes to ``out_dir`` (outputs, quarantines and the checkpoint) and returns
the running query; each ``read_*`` function reads the drained result. Once
every input file has been processed the result equals the batch job over
the whole table, whatever the micro-batch boundaries, redeliveries and
restarts in between.

The file source takes new files in modification-time order, and the jobs
that depend on order (near-miss alerts, and the lifecycle beyond the hour for
which it holds commands) take that as arrival order: log files must land in
the order their rows arrived, as an ingest gateway writes them.

Redelivered rows share a ``seq``. They are removed with a stateful
``dropDuplicates("seq")``, which is exact. Its state is not bounded by event
time: that would drop first deliveries that arrive late.

Outputs that only grow go to the file sink, which commits each batch once
through its metadata log. Outputs that change per key go through
``foreachBatch`` into batch-keyed upsert logs (see ``sinks``), since plain
Parquet has no MERGE.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crewflow.functions import columns as C
from crewflow.operators import changes, intake, lifecycle, matching
from crewflow.operators.ordering import first_at_or_above, global_rank, neighbour_in_group, running_max
from crewflow.session import ensure_checkpoint_dir
from crewflow.sources.tables import SCHEMAS, read_stream, read_table
from crewflow.streaming import sinks


# Upsert logs compact themselves after this many micro-batches.
COMPACT_EVERY = 20
# Ids of the jobs that a micro-batch changes are sent to every task up to this number, else they are joined by a shuffle.
BROADCAST_JOBS = 100_000


_ADAPTIVE = "spark.sql.adaptive.enabled"


def persisted(process):
    """Run a ``foreachBatch`` function with its micro-batch cached.

    The batch feeds several writes; caching it keeps the source files from
    being read once per write. The cache is dropped when the batch is done.

    The stream runs in its own session copy with adaptive execution off, as
    stateful streaming plans need a fixed partition count. The jobs run here
    are ordinary batch queries, so adaptive execution is switched on for
    them (coalescing small shuffles, splitting skewed joins) and the
    stream's setting is put back before the next micro-batch is planned.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        before = conf.get(_ADAPTIVE)
        conf.set(_ADAPTIVE, "true")
        batch.persist()
        try:
            process(batch, batch_id)
        finally:
            batch.unpersist()
            conf.set(_ADAPTIVE, before)
    return run


def batch_writer(df: DataFrame, out_dir: str, trigger: dict | None):
    writer = df.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True}))


def _file_sink(df: DataFrame, out_dir: str, name: str, trigger: dict | None) -> StreamingQuery:
    return (batch_writer(df, out_dir, trigger).format("parquet").outputMode("append")
            .option("path", f"{out_dir}/{name}").start())


def _read_sink(spark: SparkSession, out_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{out_dir}/{name}")


# --- stream_assign ------------------------------------------------------------

ASSIGNED_ROWS = T.StructType([T.StructField("seq", T.LongType()), T.StructField("id", T.LongType()),
                              T.StructField("status", T.StringType()),
                              T.StructField("assigned_technician_id", T.LongType())])


def assign_arrivals(job_rows: DataFrame, technicians: DataFrame) -> DataFrame:
    """Arriving job rows after one assign call each: a stream-static join to the winners."""
    winners = matching.first_qualified(technicians).select(
        F.col("skill").alias("required_skill"), F.col("technician_id").alias("_winner"))
    take = C.is_pending("status") & F.col("_winner").isNotNull()
    return (job_rows.join(winners, "required_skill", "left")
            .select("seq", "id",
                    F.when(take, F.lit(C.ASSIGNED)).otherwise(F.col("status")).alias("status"),
                    F.when(take, F.col("_winner")).otherwise(F.col("assigned_technician_id"))
                    .alias("assigned_technician_id")))


def _assign_batch(spark: SparkSession, tables_dir: str, out_dir: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        roster = read_table(spark, tables_dir, "technicians")
        sinks.write_batch(assign_arrivals(batch, roster), f"{out_dir}/assigned_batches", batch_id)
    return process


def start_stream_assign(spark: SparkSession, tables_dir: str, out_dir: str,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None,
                        refresh_roster: bool = False) -> StreamingQuery:
    """Assign arriving job rows against the technician roster.

    By default the roster is read when the stream starts and joined to each
    micro-batch (a stream-static join into the file sink). With
    ``refresh_roster`` every micro-batch reads the roster afresh inside
    ``foreachBatch``, so technicians added while the stream runs are matched
    from the next batch on; each batch then writes its own folder.
    """
    rows = read_stream(spark, tables_dir, "job_changes", max_files_per_trigger).dropDuplicates(["seq"])
    if refresh_roster:
        return (batch_writer(rows, out_dir, trigger)
                .foreachBatch(persisted(_assign_batch(spark, tables_dir, out_dir))).start())
    out = assign_arrivals(rows, read_table(spark, tables_dir, "technicians"))
    return _file_sink(out, out_dir, "assigned", trigger)


def read_stream_assign(spark: SparkSession, out_dir: str, refresh_roster: bool = False) -> DataFrame:
    """The assigned rows written so far; pass the ``refresh_roster`` the stream ran with."""
    if refresh_roster:
        return sinks.read_batches(spark, f"{out_dir}/assigned_batches", ASSIGNED_ROWS).drop(sinks.BATCH)
    return _read_sink(spark, out_dir, "assigned", ASSIGNED_ROWS)


# --- stream_assign_outcomes ---------------------------------------------------

OUTCOME_ROWS = T.StructType([T.StructField("seq", T.LongType()), T.StructField("job_id", T.LongType()),
                             T.StructField("code", T.IntegerType()),
                             T.StructField("detail", T.StringType()),
                             T.StructField("technician_id", T.LongType())])
_FIRST_CALLS = T.StructType([T.StructField("job_id", T.LongType()), T.StructField("first_seq", T.LongType())])


def _outcome_logs(spark: SparkSession, out_dir: str) -> tuple[sinks.UpsertLog, sinks.UpsertLog]:
    return (sinks.UpsertLog(spark, f"{out_dir}/outcomes", OUTCOME_ROWS, ["seq"], COMPACT_EVERY),
            sinks.UpsertLog(spark, f"{out_dir}/first_calls", _FIRST_CALLS, ["job_id"], COMPACT_EVERY))


def _outcomes_batch(spark: SparkSession, tables_dir: str, out_dir: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        outcomes, first_calls = _outcome_logs(spark, out_dir)
        touched = batch.select("job_id").distinct()
        # Calls answered 200 before join the batch again, so a smaller seq takes the 200 from them.
        earlier = first_calls.current(before=batch_id).join(touched, "job_id", "left_semi")
        calls = batch.select("seq", "job_id").unionByName(
            earlier.select(F.col("first_seq").alias("seq"), "job_id"))
        answers = matching.answer_calls(read_table(spark, tables_dir, "jobs"),
                                        read_table(spark, tables_dir, "technicians"), calls).checkpoint()
        outcomes.write(answers, batch_id)
        first_calls.write(answers.where(F.col("code") == 200)
                          .select("job_id", F.col("seq").alias("first_seq")), batch_id)
    return process


def start_stream_assign_outcomes(spark: SparkSession, tables_dir: str, out_dir: str,
                                 trigger: dict | None = None,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Answer assign calls as they arrive, in whatever order.

    The lowest seq that got 200 is kept per job. A call with a smaller one
    takes the 200 over, and the answer it displaces is written again as 400.
    """
    ensure_checkpoint_dir(spark)
    commands = read_stream(spark, tables_dir, "commands", max_files_per_trigger)
    calls = (commands.where((F.col("action") == C.ASSIGN) & F.col("job_id").isNotNull())
             .dropDuplicates(["seq"]).select("seq", "job_id"))
    return (batch_writer(calls, out_dir, trigger)
            .foreachBatch(persisted(_outcomes_batch(spark, tables_dir, out_dir))).start())


def read_stream_assign_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    return _outcome_logs(spark, out_dir)[0].current()


# --- keyed aggregates upserted per micro-batch ------------------------------

def _upsert_query(df: DataFrame, log: sinks.UpsertLog, out_dir: str,
                  trigger: dict | None) -> StreamingQuery:
    return (batch_writer(df, out_dir, trigger).outputMode("update")
            .foreachBatch(lambda batch, batch_id: log.write(batch, batch_id))
            .start())


def _log(spark: SparkSession, out_dir: str, name: str, schema: T.StructType,
         keys: list[str]) -> sinks.UpsertLog:
    return sinks.UpsertLog(spark, f"{out_dir}/{name}", schema, keys, COMPACT_EVERY)


def _current(spark: SparkSession, out_dir: str, log: str, schema: T.StructType,
             keys: list[str]) -> DataFrame:
    return _log(spark, out_dir, log, schema, keys).current()


_CLICK_COUNTS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("facet", T.StringType()),
                              T.StructField("item", T.StringType()), T.StructField("clicks", T.LongType()),
                              T.StructField("last_seq", T.LongType())])


_SELECTIONS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("facet", T.StringType()),
                            T.StructField("items", T.ArrayType(T.StringType()))])


def _selections_from_counts(counts: DataFrame) -> DataFrame:
    kept = F.when(F.col("clicks") % 2 == 1, F.struct("last_seq", "item"))
    return (counts.groupBy("user_id", "facet")
            .agg(F.array_sort(F.collect_list(kept)).alias("_picked"))
            .select("user_id", "facet", F.transform("_picked", lambda s: s["item"]).alias("items")))


def _selections_batch(counts_log: sinks.UpsertLog, selections_log: sinks.UpsertLog):
    def process(batch: DataFrame, batch_id: int) -> None:
        counts_log.write(batch, batch_id)
        touched = batch.select("user_id", "facet").distinct()
        counts = counts_log.current(before=batch_id + 1).join(touched, ["user_id", "facet"], "left_semi")
        selections_log.write(_selections_from_counts(counts), batch_id)
    return process


def start_stream_current_selections(spark: SparkSession, tables_dir: str, out_dir: str,
                                    trigger: dict | None = None,
                                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each dispatcher's selection per facet as an upserted table.

    A streaming aggregate keeps the click count and last click per (user,
    facet, item); each micro-batch upserts the changed counts, then rebuilds
    and upserts the selections of just the (user, facet) pairs it touched.
    """
    clicks = read_stream(spark, tables_dir, "toggles", max_files_per_trigger).dropDuplicates(["seq"]).where(F.col("item").isNotNull())
    counts = (clicks.groupBy("user_id", "facet", "item")
              .agg(F.count(F.lit(1)).alias("clicks"), F.max("seq").alias("last_seq")))
    counts_log = _log(spark, out_dir, "click_counts", _CLICK_COUNTS, ["user_id", "facet", "item"])
    selections_log = _log(spark, out_dir, "selections", _SELECTIONS, ["user_id", "facet"])
    return (batch_writer(counts, out_dir, trigger).outputMode("update")
            .foreachBatch(persisted(_selections_batch(counts_log, selections_log))).start())


def read_stream_current_selections(spark: SparkSession, out_dir: str) -> DataFrame:
    return _current(spark, out_dir, "selections", _SELECTIONS, ["user_id", "facet"])


_LATEST_PINGS = T.StructType([T.StructField("technician_id", T.LongType()),
                              T.StructField("ts", T.TimestampType()), T.StructField("seq", T.LongType()),
                              T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
                              T.StructField("source", T.StringType())])


def start_stream_latest_positions(spark: SparkSession, tables_dir: str, out_dir: str,
                                  trigger: dict | None = None,
                                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Newest usable ping per technician, upserted each micro-batch.

    Copies and late pings need no special handling: the newest ping by
    ``(ts, seq)`` is a maximum, which neither repeats nor order changes.
    """
    pings = read_stream(spark, tables_dir, "positions", max_files_per_trigger)
    newest = (pings.where(C.is_usable_position()).groupBy("technician_id")
              .agg(F.max(F.struct("ts", "seq", "lat", "lon", "source")).alias("_p"))
              .select("technician_id", "_p.ts", "_p.seq", "_p.lat", "_p.lon", "_p.source"))
    log = _log(spark, out_dir, "latest_pings", _LATEST_PINGS, ["technician_id"])
    return _upsert_query(newest, log, out_dir, trigger)


def read_stream_latest_positions(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    newest = _current(spark, out_dir, "latest_pings", _LATEST_PINGS, ["technician_id"])
    return (read_table(spark, tables_dir, "technicians").select(F.col("id").alias("technician_id"))
            .join(newest, "technician_id", "left")
            .select("technician_id", "lat", "lon", "source", "ts", "seq"))


_LATEST_CHANGES = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("ts", T.TimestampType()),
     T.StructField("last_change_seq", T.LongType())]
    + [f for f in SCHEMAS["job_changes"].fields if f.name in changes.DATA_COLUMNS])


def start_stream_merge_job_changes(spark: SparkSession, tables_dir: str, out_dir: str,
                                   trigger: dict | None = None,
                                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Newest change per job id by ``(ts, seq)``, upserted each micro-batch."""
    feed = read_stream(spark, tables_dir, "job_changes", max_files_per_trigger)
    image = F.struct("ts", "seq", *changes.DATA_COLUMNS)
    newest = (feed.groupBy("id").agg(F.max(image).alias("_w"))
              .select("id", F.col("_w.ts").alias("ts"), F.col("_w.seq").alias("last_change_seq"),
                      *[F.col(f"_w.{c}").alias(c) for c in changes.DATA_COLUMNS]))
    log = _log(spark, out_dir, "latest_changes", _LATEST_CHANGES, ["id"])
    return _upsert_query(newest, log, out_dir, trigger)


def read_stream_merge_job_changes(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    newest = _current(spark, out_dir, "latest_changes", _LATEST_CHANGES, ["id"])
    latest = newest.select("id", "last_change_seq", *changes.DATA_COLUMNS)
    return changes.overlay(read_table(spark, tables_dir, "jobs"), latest)


# --- foreachBatch jobs with state kept in batch-keyed logs ------------------

def _scalar_or(df: DataFrame, column, default) -> Column:
    """A one-value aggregate of ``df`` as a scalar subquery, ``default`` when null."""
    return F.coalesce(df.select(column).scalar(), F.lit(default))


NEW_JOB_ROWS = T.StructType([T.StructField("created_seq", T.LongType()), T.StructField("id", T.LongType()),
                             T.StructField("customer_name", T.StringType()),
                             T.StructField("location", T.StringType()),
                             T.StructField("required_skill", T.StringType()),
                             T.StructField("status", T.StringType()),
                             T.StructField("assigned_technician_id", T.LongType()),
                             T.StructField("time_window_start", T.TimestampType())])
_ID_MARKS = T.StructType([T.StructField("_k", T.IntegerType()), T.StructField("last_id", T.LongType())])


def _mark_log(spark: SparkSession, out_dir: str, name: str, schema: T.StructType) -> sinks.UpsertLog:
    """A running value carried between micro-batches, one row under key 0."""
    return sinks.UpsertLog(spark, f"{out_dir}/{name}", schema, ["_k"], COMPACT_EVERY)


def _intake_batch(spark: SparkSession, jobs: DataFrame, out_dir: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        rejected = intake.rejected_requests(batch, intake.JOB_PARAMETERS)
        sinks.write_batch(rejected, f"{out_dir}/quarantine", batch_id)
        id_marks = _mark_log(spark, out_dir, "id_marks", _ID_MARKS)
        marks = id_marks.current(before=batch_id)
        snapshot_top = _scalar_or(jobs, F.max("id"), 0)
        base = F.greatest(_scalar_or(marks, F.max("last_id"), 0), snapshot_top)
        valid = batch.where(F.col("customer_name").isNotNull() & F.col("location").isNotNull()
                            & F.col("required_skill").isNotNull())
        ranked = global_rank(valid, ["seq"], "_rank")
        rows = ranked.select(F.col("seq").alias("created_seq"), (base + F.col("_rank")).alias("id"),
                             "customer_name", "location", "required_skill",
                             F.lit(C.PENDING).alias("status"),
                             F.lit(None).cast("long").alias("assigned_technician_id"),
                             F.lit(None).cast("timestamp").alias("time_window_start"))
        sinks.write_batch(rows, f"{out_dir}/new_jobs", batch_id)
        written = sinks.read_batches(spark, f"{out_dir}/new_jobs", NEW_JOB_ROWS).where(
            F.col(sinks.BATCH) == batch_id)
        top = written.select(F.lit(0).alias("_k"),
                             F.greatest(F.max("id"), marks.select(F.max("last_id")).scalar())
                             .alias("last_id"))
        id_marks.write(top.where(F.col("last_id").isNotNull()), batch_id)
    return process


def start_stream_job_intake(spark: SparkSession, tables_dir: str, out_dir: str,
                            trigger: dict | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append valid create-job calls as pending jobs as they arrive.

    Each micro-batch numbers its valid calls after the highest id handed out
    by earlier batches (kept as one row per batch) or the snapshot, and
    quarantines the invalid ones with code 422 (``rejected_requests``).
    Because a batch only reads the marks of batches before it, a re-run of a
    batch hands out the same ids again.
    """
    calls = read_stream(spark, tables_dir, "job_requests", max_files_per_trigger)
    jobs = read_table(spark, tables_dir, "jobs")
    return (batch_writer(calls, out_dir, trigger)
            .foreachBatch(persisted(_intake_batch(spark, jobs, out_dir))).start())


def read_stream_job_intake(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows created so far, without the start time that no create call sets."""
    return _new_jobs(spark, out_dir).drop("time_window_start")


def _new_jobs(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_batches(spark, f"{out_dir}/new_jobs", NEW_JOB_ROWS).drop(sinks.BATCH)


def read_stream_jobs_table(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The jobs table with the rows that ``start_stream_job_intake`` appended so far."""
    return read_table(spark, tables_dir, "jobs").unionByName(_new_jobs(spark, out_dir))


_JOB_STATE = T.StructType([f for f in SCHEMAS["jobs"].fields])
_HIGH_MARKS = T.StructType([T.StructField("_k", T.IntegerType()), T.StructField("high_ts", T.TimestampType())])
_LATE_ROWS = T.StructType([T.StructField("seq", T.LongType()), T.StructField("job_id", T.LongType()),
                           T.StructField("action", T.StringType()), T.StructField("ts", T.TimestampType()),
                           T.StructField("watermark_ts", T.TimestampType())])


def _apply_commands(spark: SparkSession, tables_dir: str, out_dir: str, late_after: str,
                    commands: DataFrame, batch_id: int) -> None:
    """Report the late ones among ``commands`` and replay the others from the jobs' current state."""
    jobs, technicians = (read_table(spark, tables_dir, name) for name in ("jobs", "technicians"))
    high_marks = _mark_log(spark, out_dir, "high_marks", _HIGH_MARKS)
    job_log = sinks.UpsertLog(spark, f"{out_dir}/job_log", _JOB_STATE, ["id"], COMPACT_EVERY)
    prior_high = high_marks.current(before=batch_id).select(F.max("high_ts")).scalar()
    marked = running_max(commands, "seq", "ts", "_high", inclusive=False)
    watermark = F.greatest(F.col("_high"), prior_high) - F.expr(f"INTERVAL {late_after}")
    marked = marked.withColumn("watermark_ts", watermark).checkpoint(eager=True)
    late = F.coalesce(F.col("ts") < F.col("watermark_ts"), F.lit(False))
    sinks.write_batch(marked.where(late).select("seq", "job_id", "action", "ts", "watermark_ts"),
                      f"{out_dir}/late", batch_id)
    high = marked.select(F.lit(0).alias("_k"), F.greatest(F.max("ts"), prior_high).alias("high_ts"))
    high_marks.write(high.where(F.col("high_ts").isNotNull()), batch_id)
    on_time = marked.where(~late).select(*SCHEMAS["commands"].fieldNames())
    touched = on_time.where(F.col("job_id").isNotNull()).select(F.col("job_id").alias("id")).distinct().checkpoint()
    if touched.count() <= BROADCAST_JOBS:
        touched = F.broadcast(touched)
    earlier = job_log.current(before=batch_id, only=touched)
    current = (jobs.join(touched, "id", "left_semi").join(earlier.select("id"), "id", "left_anti")
               .unionByName(earlier))
    final, outcomes = lifecycle.replay(current, technicians, on_time)
    sinks.write_batch(outcomes.drop("ts"), f"{out_dir}/outcomes", batch_id)
    job_log.write(final, batch_id)


def _held_commands(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    held = sinks.read_batches(spark, f"{out_dir}/held", SCHEMAS["commands"])
    return held.where(F.col(sinks.BATCH) == batch_id).drop(sinks.BATCH)


def _lifecycle_batch(spark: SparkSession, tables_dir: str, out_dir: str, late_after: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        waiting = _held_commands(spark, out_dir, batch_id - 1).unionByName(batch).checkpoint()
        # Earlier commands may still come for an hour of event time after any command, so the first one
        # that is newer holds back all after it. A late command has an old ts but releases nothing.
        clock = waiting.agg(F.max("ts")).first()[0]
        newer = F.col("ts") > F.lit(clock) - F.expr(f"INTERVAL {late_after}")
        first_held = waiting.where(newer).agg(F.min("seq")).first()[0]
        released = F.lit(False) if first_held is None else F.col("seq") < first_held
        sinks.write_batch(waiting.where(~released), f"{out_dir}/held", batch_id)
        _apply_commands(spark, tables_dir, out_dir, late_after, waiting.where(released), batch_id)
    return process


def finish_stream_lifecycle(spark: SparkSession, tables_dir: str, out_dir: str, late_after: str = "1 HOUR") -> None:
    """Apply the commands still held once the stream is drained.

    They are written as the batch after the last one. A stream that is started
    again writes that batch anew, from the commands held and what has arrived,
    so finishing in between neither repeats nor loses a command.
    """
    held = sinks.read_batches(spark, f"{out_dir}/held", SCHEMAS["commands"])
    last = held.agg(F.max(sinks.BATCH)).first()[0]
    if last is not None:
        _apply_commands(spark, tables_dir, out_dir, late_after, _held_commands(spark, out_dir, last), last + 1)


def start_stream_lifecycle(spark: SparkSession, tables_dir: str, out_dir: str,
                           late_after: str = "1 HOUR", trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Apply the command stream to jobs in seq order, dropping late commands.

    A command is held until all up to it in seq order are ``late_after`` older than
    the newest, so that those that overtook each other are applied in seq order;
    call ``finish_stream_lifecycle`` after draining the stream for the rest.
    A command is late when its ts trails the greatest ts of all earlier
    commands by more than ``late_after``; late ones are reported and change
    nothing. Each micro-batch marks lateness with a running maximum carried
    over from earlier batches (one mark row per batch), replays its on-time
    commands from the jobs' current state (snapshot overlaid with the job
    log) and upserts the changed jobs into the log, so a finished job is
    never reset to its snapshot row.
    """
    commands = read_stream(spark, tables_dir, "commands", max_files_per_trigger).dropDuplicates(["seq"])
    ensure_checkpoint_dir(spark)
    return (batch_writer(commands, out_dir, trigger)
            .foreachBatch(persisted(_lifecycle_batch(spark, tables_dir, out_dir, late_after))).start())


def read_stream_lifecycle(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    log = sinks.UpsertLog(spark, f"{out_dir}/job_log", _JOB_STATE, ["id"], COMPACT_EVERY).current()
    jobs = read_table(spark, tables_dir, "jobs")
    return jobs.join(log.select("id"), "id", "left_anti").unionByName(log)


def read_stream_lifecycle_late(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_batches(spark, f"{out_dir}/late", _LATE_ROWS).drop(sinks.BATCH)


_NEAR_STATE = T.StructType([T.StructField("job_id", T.LongType()), T.StructField("status", T.StringType()),
                            T.StructField("time_window_start", T.TimestampType()),
                            T.StructField("alerted", T.BooleanType())])
_CLOCK_MARKS = T.StructType([T.StructField("_k", T.IntegerType()), T.StructField("clock", T.TimestampType())])
ALERT_ROWS = T.StructType([T.StructField("job_id", T.LongType()), T.StructField("alert_seq", T.LongType()),
                           T.StructField("time_window_start", T.TimestampType())])
_BEFORE_ALL = -(2 ** 63)


def near_miss_alerts(rows: DataFrame, waiting: DataFrame, done: DataFrame, prior_clock,
                     minutes: int = C.NEAR_MISS_MINUTES) -> DataFrame:
    """Alerts raised by one slice of the change feed.

    ``rows`` are distinct changes ``(seq, ts, job_id, status,
    time_window_start)``; ``waiting`` holds jobs carried in with their
    latest state, ``done`` the jobs that already alerted, ``prior_clock`` the
    clock before the slice (a Column, null at the start).

    Each job state holds from its row until the job's next row. It alerts at
    the first row of the slice, from the state's start on, whose clock (the
    greatest ts so far) reaches ``time_window_start - minutes``. The clock
    only rises with seq, so that row is the later of the state's start and
    the first row whose clock reaches the threshold, found by
    ``first_at_or_above`` with a sort instead of a range join.
    """
    clocked = running_max(rows, "seq", "ts", "_c", inclusive=True).withColumn(
        "clock", F.greatest(F.col("_c"), prior_clock)).drop("_c")
    clocked = clocked.checkpoint(eager=True)
    own = (neighbour_in_group(clocked, ["job_id"], ["seq"], "seq", "end_seq", following=True)
           .select("job_id", F.col("seq").alias("start_seq"), "end_seq", "status", "time_window_start"))
    firsts = clocked.groupBy("job_id").agg(F.min("seq").alias("end_seq"))
    carried = (waiting.join(firsts, "job_id", "left")
               .select("job_id", F.lit(_BEFORE_ALL).alias("start_seq"), "end_seq", "status",
                       "time_window_start"))
    states = (own.unionByName(carried).join(done.select("job_id"), "job_id", "left_anti")
              .where((F.col("status") == C.PENDING) & F.col("time_window_start").isNotNull())
              .withColumn("_threshold", F.unix_micros(F.col("time_window_start"))
                          - F.lit(minutes * 60_000_000)))
    records = clocked.select(F.unix_micros("clock").alias("_value"), "seq")
    located = first_at_or_above(records, "_value", "seq", states, "_threshold", "_reach")
    alert_at = F.greatest(F.col("start_seq"), F.col("_reach"))
    hits = (located.where(F.col("_reach").isNotNull())
            .withColumn("alert_seq", alert_at)
            .where(F.col("end_seq").isNull() | (F.col("alert_seq") < F.col("end_seq"))))
    first = hits.groupBy("job_id").agg(F.min(F.struct("alert_seq", "time_window_start")).alias("_a"))
    return first.select("job_id", F.col("_a.alert_seq").alias("alert_seq"),
                        F.col("_a.time_window_start").alias("time_window_start"))


def _near_miss_batch(spark: SparkSession, out_dir: str, minutes: int):
    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("seq", "ts", F.col("id").alias("job_id"), "status", "time_window_start")
        clock_marks = _mark_log(spark, out_dir, "clock_marks", _CLOCK_MARKS)
        job_state = sinks.UpsertLog(spark, f"{out_dir}/job_state", _NEAR_STATE, ["job_id"], COMPACT_EVERY)
        marks = clock_marks.current(before=batch_id)
        prior_clock = marks.select(F.max("clock")).scalar()
        state = job_state.current(before=batch_id)
        done = state.where(F.col("alerted"))
        # Only jobs whose alert is due by the end of the batch take part in it.
        clock = F.greatest(batch.select(F.max("ts")).scalar(), prior_clock)
        due = F.col("time_window_start") - F.expr(f"INTERVAL {int(minutes)} MINUTES") <= clock
        waiting = state.where(~F.col("alerted") & (F.col("status") == C.PENDING) & due).drop("alerted")
        alerts = near_miss_alerts(rows, waiting, done, prior_clock, minutes)
        sinks.write_batch(alerts, f"{out_dir}/alerts", batch_id)
        fresh = sinks.read_batches(spark, f"{out_dir}/alerts", ALERT_ROWS).where(
            F.col(sinks.BATCH) == batch_id).select("job_id", F.lit(True).alias("_now"))
        newest = (rows.groupBy("job_id")
                  .agg(F.max(F.struct("seq", "status", "time_window_start")).alias("_r"))
                  .select("job_id", "_r.status", "_r.time_window_start",
                          F.lit(True).alias("_r_seen")))
        touched = (newest.join(fresh, "job_id", "full")
                   .join(state.select("job_id", F.col("status").alias("_old_status"),
                                      F.col("time_window_start").alias("_old_start"),
                                      F.col("alerted").alias("_old_alerted")), "job_id", "left"))
        has_row = F.col("_r_seen").isNotNull()
        touched = (touched.select(
            "job_id",
            F.when(has_row, F.col("status")).otherwise(F.col("_old_status")).alias("status"),
            F.when(has_row, F.col("time_window_start")).otherwise(F.col("_old_start"))
            .alias("time_window_start"),
            (F.coalesce("_now", F.lit(False)) | F.coalesce("_old_alerted", F.lit(False))).alias("alerted")))
        job_state.write(touched, batch_id)
        clock = batch.select(F.lit(0).alias("_k"), F.greatest(F.max("ts"), prior_clock).alias("clock"))
        clock_marks.write(clock.where(F.col("clock").isNotNull()), batch_id)
    return process


def start_stream_near_miss(spark: SparkSession, tables_dir: str, out_dir: str,
                           minutes: int = C.NEAR_MISS_MINUTES, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Alert once per job when its pending state comes within ``minutes`` of its start.

    The clock is the greatest ts seen so far. State between micro-batches is
    one clock row per batch and an upsert log of each job's latest state and
    whether it has alerted, so a restart neither repeats nor loses alerts.
    """
    feed = read_stream(spark, tables_dir, "job_changes", max_files_per_trigger).dropDuplicates(["seq"])
    return (batch_writer(feed, out_dir, trigger)
            .foreachBatch(persisted(_near_miss_batch(spark, out_dir, minutes))).start())


def read_stream_near_miss(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_batches(spark, f"{out_dir}/alerts", ALERT_ROWS).drop(sinks.BATCH)
