"""Job lifecycle: commands judged against the snapshot, and the full replay.

Transitions, with statuses and actions compared exactly:

=============  ===================================  =====================
action         from                                 to
=============  ===================================  =====================
assign         pending                              assigned (skill winner)
start          assigned                             in_progress
complete       in_progress                          completed
cancel         pending, assigned, in_progress       cancelled (no technician)
manual_assign  pending                              assigned (named technician)
reassign       assigned                             assigned (named technician)
=============  ===================================  =====================

Replay codes: 422 when job_id or action is null, or a manual_assign or
reassign names no technician; 400 for a missing job, an unknown action or a
wrong status; 404 when an assign finds no skill holder or a named technician
does not exist; 200 otherwise. Rejected commands change nothing.

In the replay, a command's code depends on the status that all earlier
commands have left its job in. ``state_scan`` works that out without gathering
a job's history into one task, since one job may draw a large share of all
commands. Code and technician then follow from column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewflow.functions import columns as C
from crewflow.operators import state_scan as S
from crewflow.operators.matching import holder_timeline


def distinct_commands(commands: DataFrame) -> DataFrame:
    """One row per seq: redelivered copies removed, everything else kept.

    Redelivered rows are exact copies, so a plain ``distinct`` removes them;
    it runs as a hash aggregate keyed by the whole row.
    """
    return commands.distinct()


def command_problem(job_id: str = "job_id", action: str = "action",
                    technician_id: str = "technician_id") -> Column:
    """Why a command cannot be applied at all, or null."""
    return (F.when(F.col(job_id).isNull(), F.lit("missing_job_id"))
            .when(F.col(action).isNull(), F.lit("missing_action"))
            .when(F.col(action).isin(C.MANUAL_ASSIGN, C.REASSIGN)
                  & F.col(technician_id).isNull(), F.lit("missing_technician_id")))


def validate_commands(commands: DataFrame) -> DataFrame:
    """``(seq, valid, problem)`` per distinct command."""
    return (distinct_commands(commands)
            .select("seq", command_problem().alias("problem"))
            .select("seq", F.col("problem").isNull().alias("valid"), "problem"))


def command_volume_daily(commands: DataFrame) -> DataFrame:
    """Distinct commands per UTC day and stored action value."""
    return (distinct_commands(commands)
            .groupBy(C.utc_date("ts").alias("day"), "action")
            .agg(F.count(F.lit(1)).alias("commands")))


# --- commands judged one by one against the snapshot -----------------------

def _targeted_jobs(commands: DataFrame, action: str) -> DataFrame:
    return (commands.where((F.col("action") == action) & F.col("job_id").isNotNull())
            .select(F.col("job_id").alias("id")).distinct()
            .withColumn("_hit", F.lit(True)))


def _apply_simple(jobs: DataFrame, commands: DataFrame, action: str,
                  from_statuses: tuple[str, ...], to_status: str, clear_technician: bool) -> DataFrame:
    hit = jobs.join(_targeted_jobs(commands, action), "id", "left")
    move = F.col("_hit").isNotNull() & C.is_one_of("status", from_statuses)
    tech = F.col("assigned_technician_id")
    if clear_technician:
        tech = F.when(move, F.lit(None).cast("long")).otherwise(tech)
    return hit.select(
        "id", "customer_name", "location", "required_skill",
        F.when(move, F.lit(to_status)).otherwise(F.col("status")).alias("status"),
        tech.alias("assigned_technician_id"), "time_window_start", "created_seq")


def start_jobs(jobs: DataFrame, commands: DataFrame) -> DataFrame:
    """Assigned jobs named by a start call become in_progress."""
    return _apply_simple(jobs, commands, C.START, (C.ASSIGNED,), C.IN_PROGRESS, False)


def complete_jobs(jobs: DataFrame, commands: DataFrame) -> DataFrame:
    """In-progress jobs named by a complete call become completed."""
    return _apply_simple(jobs, commands, C.COMPLETE, (C.IN_PROGRESS,), C.COMPLETED, False)


def cancel_jobs(jobs: DataFrame, commands: DataFrame) -> DataFrame:
    """Unfinished jobs named by a cancel call become cancelled, without technician."""
    return _apply_simple(jobs, commands, C.CANCEL, C.OPEN_STATUSES, C.CANCELLED, True)


def _named_calls(commands: DataFrame, technicians: DataFrame, action: str, pick_latest: bool) -> DataFrame:
    known = technicians.select(F.col("id").alias("technician_id"))
    calls = (commands.where((F.col("action") == action) & F.col("job_id").isNotNull())
             .select("seq", "job_id", "technician_id")
             .join(known, "technician_id", "left_semi"))
    pick = F.max_by if pick_latest else F.min_by
    return (calls.groupBy(F.col("job_id").alias("id"))
            .agg(pick("technician_id", "seq").alias("_named")))


def _apply_named(jobs: DataFrame, named: DataFrame, from_status: str) -> DataFrame:
    hit = jobs.join(named, "id", "left")
    move = F.col("_named").isNotNull() & C.equals("status", from_status)
    return hit.select(
        "id", "customer_name", "location", "required_skill",
        F.when(move, F.lit(C.ASSIGNED)).otherwise(F.col("status")).alias("status"),
        F.when(move, F.col("_named")).otherwise(F.col("assigned_technician_id"))
        .alias("assigned_technician_id"), "time_window_start", "created_seq")


def manual_assign(jobs: DataFrame, technicians: DataFrame, commands: DataFrame) -> DataFrame:
    """Pending jobs go to the technician of their earliest valid manual_assign call."""
    return _apply_named(jobs, _named_calls(commands, technicians, C.MANUAL_ASSIGN, False), C.PENDING)


def reassign_jobs(jobs: DataFrame, technicians: DataFrame, commands: DataFrame) -> DataFrame:
    """Assigned jobs move to the technician of their latest valid reassign call."""
    return _apply_named(jobs, _named_calls(commands, technicians, C.REASSIGN, True), C.ASSIGNED)


# --- full replay -------------------------------------------------------------

def classify_commands(jobs: DataFrame, technicians: DataFrame, commands: DataFrame,
                      in_arrival_order: bool = False) -> DataFrame:
    """Distinct commands with everything their code depends on besides order.

    Adds ``problem``, ``_found`` (the job exists), ``_status0`` and ``_tech0``
    (the job's snapshot status and technician), ``_s0`` (that status as a
    code), ``_winner`` (the skill winner for assign), ``_known`` (the named
    technician exists), ``_kind``: the move the command makes when its job is
    in the right status (null when it can never be accepted), and
    ``_to_tech``: the technician such a move sets.

    With ``in_arrival_order`` a command sees only jobs and technicians whose
    ``created_seq`` is below its own seq. Ids rise with ``created_seq`` for all
    rows made after the snapshot, so the lowest-id holder of a skill is also the
    first one to be seen, and one winner per skill is enough.
    """
    since = F.col("created_seq") if in_arrival_order else F.lit(None).cast("long")
    technicians = technicians.withColumn("created_seq", since)
    winners = (holder_timeline(technicians).groupBy(F.col("skill").alias("required_skill"))
               .agg(F.min("technician_id").alias("_winner"),
                    F.min_by("created_seq", "technician_id").alias("_winner_since")))
    status_code = (F.when(F.col("status") == C.PENDING, F.lit(S.PENDING))
                   .when(F.col("status") == C.ASSIGNED, F.lit(S.ASSIGNED))
                   .when(F.col("status") == C.IN_PROGRESS, F.lit(S.IN_PROGRESS))
                   .otherwise(F.lit(S.OTHER)))
    facts = (jobs.select(F.col("id").alias("job_id"), F.col("status").alias("_status0"),
                         status_code.alias("_s0"),
                         F.col("assigned_technician_id").alias("_tech0"), "required_skill",
                         F.lit(True).alias("_found"), since.alias("_job_since"))
             .join(winners, "required_skill", "left")
             .drop("required_skill"))
    known = (technicians.groupBy(F.col("id").alias("technician_id"))
             .agg(F.min("created_seq").alias("_known_since")).withColumn("_known", F.lit(True)))

    def seen(since_col: str) -> Column:
        return F.col(since_col).isNull() | (F.col(since_col) < F.col("seq"))

    cmds = distinct_commands(commands).withColumn("problem", command_problem())
    joined = (cmds.join(facts, "job_id", "left")
              .join(known, "technician_id", "left")
              .withColumn("_found", F.coalesce("_found", F.lit(False)) & seen("_job_since"))
              .withColumn("_known", F.coalesce("_known", F.lit(False)) & seen("_known_since"))
              .withColumn("_winner", F.when(seen("_winner_since"), F.col("_winner")))
              .drop("_job_since", "_known_since", "_winner_since"))
    a = F.col("action")
    ok = F.col("problem").isNull() & F.col("_found")
    kind = (F.when(~ok, F.lit(None))
            .when((a == C.ASSIGN) & F.col("_winner").isNotNull(), F.lit(S.TO_ASSIGNED))
            .when((a == C.MANUAL_ASSIGN) & F.col("_known"), F.lit(S.TO_ASSIGNED))
            .when(a == C.CANCEL, F.lit(S.CANCEL))
            .when(a == C.START, F.lit(S.START))
            .when(a == C.COMPLETE, F.lit(S.COMPLETE))
            .when((a == C.REASSIGN) & F.col("_known"), F.lit(S.REASSIGN)))
    target_tech = (F.when(a == C.ASSIGN, F.col("_winner"))
                   .when(a.isin(C.MANUAL_ASSIGN, C.REASSIGN), F.col("technician_id")))
    return joined.withColumn("_kind", kind).withColumn("_to_tech", target_tech)


def _first(condition: Column, prefix: str, extra: tuple[str, ...] = ("_kind", "ts", "_to_tech")) -> list:
    """Aggregates picking the lowest-seq row meeting ``condition``: seq and ``extra``."""
    order = F.when(condition, F.col("seq"))
    names = {"_kind": "kind", "ts": "ts", "_to_tech": "tech"}
    return [F.min(order).alias(f"{prefix}_seq")] + [
        F.min_by(c, order).alias(f"{prefix}_{names[c]}") for c in extra]


def replay_outcomes(jobs: DataFrame, technicians: DataFrame, commands: DataFrame,
                    in_arrival_order: bool = False) -> DataFrame:
    """``(seq, job_id, action, code, technician_id, ts)`` for every distinct command.

    ``technician_id`` is the job's technician after an accepted command and
    null otherwise; ``ts`` is kept for reports built on the outcomes.
    ``in_arrival_order`` hides jobs and technicians from commands that came before them.
    """
    rows = S.with_states(classify_commands(jobs, technicians, commands, in_arrival_order))
    before, a = F.col("_before"), F.col("action")
    accepted_from = (F.when(a.isin(C.ASSIGN, C.MANUAL_ASSIGN), before == S.PENDING)
                     .when(a.isin(C.REASSIGN, C.START), before == S.ASSIGNED)
                     .when(a == C.COMPLETE, before == S.IN_PROGRESS)
                     .when(a == C.CANCEL, before.isin(S.PENDING, S.ASSIGNED, S.IN_PROGRESS))
                     .otherwise(F.lit(False)))
    found_target = (F.when(a == C.ASSIGN, F.col("_winner").isNotNull())
                    .when(a.isin(C.MANUAL_ASSIGN, C.REASSIGN), F.col("_known"))
                    .otherwise(F.lit(True)))
    code = (F.when(F.col("problem").isNotNull(), F.lit(422))
            .when(~F.col("_found") | ~accepted_from, F.lit(400))
            .when(~found_target, F.lit(404))
            .otherwise(F.lit(200)))
    technician = (F.when(a.isin(C.ASSIGN, C.MANUAL_ASSIGN, C.REASSIGN), F.col("_to_tech"))
                  .when(a.isin(C.START, C.COMPLETE), F.col("_held")))
    return (rows.withColumn("code", code.cast("int"))
            .select("seq", "job_id", "action", "code",
                    F.when(F.col("code") == 200, technician).alias("technician_id"), "ts"))


def replay_final_jobs(jobs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every job after the replay, from the last command that was accepted for it."""
    a = F.col("action")
    status = (F.when(a == C.START, F.lit(S.IN_PROGRESS)).when(a == C.COMPLETE, F.lit(S.COMPLETED))
              .when(a == C.CANCEL, F.lit(S.CANCELLED)).otherwise(F.lit(S.ASSIGNED)))
    # A status is a number here, so that the aggregate holds only values of fixed width.
    last = (outcomes.where(F.col("code") == 200).select("job_id", "seq", "technician_id", status.alias("_status"))
            .groupBy(F.col("job_id").alias("id"))
            .agg(F.max_by("_status", "seq").alias("_status"), F.max_by("technician_id", "seq").alias("_technician")))
    moved = F.col("_status").isNotNull()
    names = {S.ASSIGNED: C.ASSIGNED, S.IN_PROGRESS: C.IN_PROGRESS, S.COMPLETED: C.COMPLETED, S.CANCELLED: C.CANCELLED}
    final = F.col("status")
    for number, name in names.items():
        final = F.when(F.col("_status") == number, F.lit(name)).otherwise(final)
    return (jobs.join(last, "id", "left")
            .select("id", "customer_name", "location", "required_skill", final.alias("status"),
                    F.when(moved, F.col("_technician")).otherwise(F.col("assigned_technician_id"))
                    .alias("assigned_technician_id"), "time_window_start", "created_seq"))


def replay(jobs: DataFrame, technicians: DataFrame, commands: DataFrame,
           in_arrival_order: bool = False) -> tuple[DataFrame, DataFrame]:
    """Replay the command log; returns ``(final_jobs, outcomes)``. The outcomes are stored, since both build on them."""
    outcomes = replay_outcomes(jobs, technicians, commands, in_arrival_order).checkpoint()
    return replay_final_jobs(jobs, outcomes), outcomes


def _by_create_call(new_jobs: DataFrame, new_job_commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New jobs and their commands in the form of ``jobs`` and ``commands``.

    Callers of new jobs know no job id, so the seq of the create call is the id on both sides.
    """
    return (new_jobs.withColumn("id", F.col("created_seq")),
            new_job_commands.withColumnRenamed("created_seq", "job_id"))


def rebuild_from_calls(jobs: DataFrame, new_jobs: DataFrame, technicians: DataFrame, commands: DataFrame,
                       new_job_commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Snapshot and new jobs after every logged call; returns ``(final_jobs, outcomes)``.

    ``technicians`` holds those of the snapshot and the new ones. Jobs do not
    affect each other, so the two command logs are replayed side by side. An
    outcome names its job by ``job_id`` or, for new jobs, by ``created_seq``.
    """
    old_final, old_outcomes = replay(jobs, technicians, commands, in_arrival_order=True)
    keyed, calls = _by_create_call(new_jobs, new_job_commands)
    new_final, new_outcomes = replay(keyed, technicians, calls, in_arrival_order=True)
    new_final = new_final.drop("id").join(new_jobs.select("id", "created_seq"), "created_seq")
    outcomes = old_outcomes.unionByName(new_outcomes.withColumnRenamed("job_id", "created_seq"),
                                        allowMissingColumns=True)
    return old_final.unionByName(new_final), outcomes


def assignment_latency(new_jobs: DataFrame, job_requests: DataFrame, technicians: DataFrame,
                       new_job_commands: DataFrame) -> DataFrame:
    """Per new job, the time from its create call to its first accepted assign or manual_assign.

    A new job is pending, so the first command able to move it on decides: if
    that is a cancel, the job is never assigned. One partial ``min`` per job
    finds it, however many calls a job draws.
    """
    keyed, calls = _by_create_call(new_jobs, new_job_commands)
    moves = (classify_commands(keyed, technicians, calls, in_arrival_order=True)
             .where(F.col("_kind").isin(S.TO_ASSIGNED, S.CANCEL)))
    first = (moves.groupBy(F.col("job_id").alias("created_seq"))
             .agg(*_first(F.lit(True), "t1", ("_kind", "ts"))))
    created = job_requests.select(F.col("seq").alias("created_seq"), F.col("ts").alias("created_ts"))
    return (new_jobs.select("created_seq", F.col("id").alias("job_id"))
            .join(created, "created_seq").join(first, "created_seq", "left")
            .withColumn("assigned_ts", F.when(F.col("t1_kind") == S.TO_ASSIGNED, F.col("t1_ts")))
            .select("created_seq", "job_id", "created_ts", "assigned_ts",
                    C.minutes_between(F.col("created_ts"), F.col("assigned_ts")).alias("minutes_to_assign")))


def replay_code_summary(outcomes: DataFrame) -> DataFrame:
    """Replay outcomes per stored action and code."""
    return outcomes.groupBy("action", "code").agg(F.count(F.lit(1)).alias("commands"))


def job_cycle_times(outcomes: DataFrame) -> DataFrame:
    """Per job completed in the replay: assignment, start and completion times.

    A job is accepted into in_progress and into completed at most once, so a
    single partial aggregate per job finds the accepted complete, the accepted
    start, and the last accepted assign-type command (all of which precede
    the start).
    """
    ok = outcomes.where(F.col("code") == 200)

    def last(cond: Column, name: str) -> list:
        order = F.when(cond, F.col("seq"))
        return [F.max(order).alias(f"{name}_seq"), F.max_by("ts", order).alias(f"{name}_ts")]

    per_job = (ok.groupBy("job_id")
               .agg(*last(F.col("action") == C.COMPLETE, "done"),
                    *last(F.col("action") == C.START, "start"),
                    *last(F.col("action").isin(C.ASSIGN, C.MANUAL_ASSIGN, C.REASSIGN), "assign"))
               .where(F.col("done_seq").isNotNull()))
    started = F.when(F.col("start_seq") < F.col("done_seq"), F.col("start_ts"))
    assigned = F.when(started.isNotNull() & (F.col("assign_seq") < F.col("start_seq")),
                      F.col("assign_ts"))
    return per_job.select(
        "job_id", assigned.alias("assigned_ts"), started.alias("started_ts"),
        F.col("done_ts").alias("completed_ts"),
        C.minutes_between(assigned, F.col("done_ts")).alias("minutes_to_complete"))


def rejected_request_hotspots(outcomes: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` job ids drawing the most rejected commands, ranked.

    The per-job counts are partial aggregates and the top-k is Spark's
    distributed take-ordered; only ``top`` rows are ever ranked together.
    """
    counts = (outcomes.where(F.col("job_id").isNotNull() & (F.col("code") != 200))
              .groupBy("job_id").agg(F.count(F.lit(1)).alias("rejected")))
    leaders = counts.orderBy(F.col("rejected").desc(), F.col("job_id").asc()).limit(top)
    order = Window.orderBy(F.col("rejected").desc(), F.col("job_id").asc())
    return leaders.select(F.row_number().over(order).cast("int").alias("rank"), "job_id", "rejected")


def late_commands(commands: DataFrame, hours: int = 1) -> DataFrame:
    """Commands whose ts is more than ``hours`` behind the high-water mark.

    The mark of a command is the greatest ts among commands with a smaller
    seq; a streaming run with that watermark delay would drop these rows.
    The running maximum over the global seq order comes from
    ``ordering.running_max``, which never moves the log into one task.
    """
    from crewflow.operators.ordering import running_max

    log = distinct_commands(commands).select("seq", "job_id", "action", "ts")
    marked = running_max(log, "seq", "ts", "_high", inclusive=False)
    mark = F.col("_high") - F.expr(f"INTERVAL {int(hours)} HOURS")
    return (marked.where(F.col("ts") < mark)
            .select("seq", "job_id", "action", "ts", mark.alias("watermark_ts")))


def replay_daily_outcomes(outcomes: DataFrame) -> DataFrame:
    """Replay outcomes per UTC day of the command's ts and response code."""
    return (outcomes.groupBy(C.utc_date("ts").alias("day"), "code")
            .agg(F.count(F.lit(1)).alias("commands")))


def technician_utilisation_daily(outcomes: DataFrame) -> DataFrame:
    """Accepted starts and completions per technician and UTC day of the command."""
    done = outcomes.where((F.col("code") == 200) & F.col("technician_id").isNotNull()
                          & F.col("action").isin(C.START, C.COMPLETE))
    return (done.groupBy("technician_id", C.utc_date("ts").alias("day"))
            .agg(F.count(F.when(F.col("action") == C.START, F.lit(1))).alias("started"),
                 F.count(F.when(F.col("action") == C.COMPLETE, F.lit(1))).alias("completed")))
