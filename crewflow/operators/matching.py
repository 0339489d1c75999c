"""Skill matching and assignment.

The assign rule: a pending job (status exactly ``pending``) goes to the
lowest-id technician whose skills, split at every comma, contain the job's
required skill exactly. Location and workload play no part.

Matching is an equi-join on the skill token, never a membership test per
job-technician pair: technician skills are exploded once into
``(technician_id, skill)`` rows and reduced to one winner per skill with a
partial (map-side) ``min``. The winner table has one row per distinct skill,
so jobs join it with adaptive execution choosing the strategy from its
measured size: a broadcast hash join when it is small, otherwise a sort-merge
join whose skewed partitions (one skill, or null skills, holding many jobs)
are split by the skew-join rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewflow.functions import columns as C
from crewflow.operators.ordering import running_min_in_group
from crewflow.session import ensure_checkpoint_dir


def technician_skills(technicians: DataFrame) -> DataFrame:
    """One row per technician and distinct skill token: ``(technician_id, skill)``.

    Tokens are untrimmed and case-sensitive; an empty skills string gives the
    token ``""``; null skills give no rows.
    """
    return (technicians.where(F.col("skills").isNotNull())
            .select(F.col("id").alias("technician_id"),
                    F.explode(F.array_distinct(C.skill_pieces("skills"))).alias("skill")))


def first_qualified(technicians: DataFrame) -> DataFrame:
    """The winner of each skill: ``(skill, technician_id)`` with the lowest holder id."""
    return (technician_skills(technicians)
            .groupBy("skill").agg(F.min("technician_id").alias("technician_id")))


def _with_winner(jobs: DataFrame, technicians: DataFrame, winner_col: str = "_winner") -> DataFrame:
    winners = first_qualified(technicians).select(
        F.col("skill").alias("required_skill"), F.col("technician_id").alias(winner_col))
    # A null required_skill never equals a key, so it finds no winner.
    return jobs.join(winners, "required_skill", "left")


def auto_assign(jobs: DataFrame, technicians: DataFrame) -> DataFrame:
    """The jobs table after one assign call per job against this snapshot.

    Each pending job whose skill has a winner becomes ``assigned`` to it; all
    other rows are unchanged. Status and technician are computed together from
    the old row, and running the result through again changes nothing.
    """
    matched = _with_winner(jobs, technicians)
    take = C.is_pending("status") & F.col("_winner").isNotNull()
    return matched.select(
        "id", "customer_name", "location", "required_skill",
        F.when(take, F.lit(C.ASSIGNED)).otherwise(F.col("status")).alias("status"),
        F.when(take, F.col("_winner")).otherwise(F.col("assigned_technician_id"))
        .alias("assigned_technician_id"),
        "time_window_start", "created_seq")


def assignment_candidates(jobs: DataFrame, technicians: DataFrame) -> DataFrame:
    """Every (pending job, technician holding its skill) pair: ``(job_id, technician_id)``.

    The output is the full candidate relation, which grows with pending jobs
    times holders per skill; assignment itself never builds it. A small file of
    jobs makes very many pairs, so jobs are spread over all tasks by id, and the
    skills of the whole roster are sent to every executor. A join that shuffles
    by skill would leave the pairs of a common skill to one task.
    """
    tasks = int(jobs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pending = (jobs.where((F.col("status") == C.PENDING) & F.col("required_skill").isNotNull())
               .select(F.col("id").alias("job_id"), F.col("required_skill").alias("skill"))
               .repartition(tasks, "job_id"))
    return pending.join(F.broadcast(technician_skills(technicians)), "skill").select("job_id", "technician_id")


def unmatched_jobs(jobs: DataFrame, technicians: DataFrame) -> DataFrame:
    """Pending jobs whose skill nobody holds, null skills included: ``(id, required_skill)``."""
    held = first_qualified(technicians).select(F.col("skill").alias("required_skill"))
    return (jobs.where(F.col("status") == C.PENDING)
            .select("id", "required_skill")
            .join(held, "required_skill", "left_anti")
            .select("id", "required_skill"))


def unmatched_skill_demand(jobs: DataFrame, technicians: DataFrame) -> DataFrame:
    """Pending jobs nobody can take, counted per required skill (null is a group)."""
    return (unmatched_jobs(jobs, technicians)
            .groupBy("required_skill").agg(F.count(F.lit(1)).alias("pending_jobs")))


def skill_coverage(jobs: DataFrame, technicians: DataFrame) -> DataFrame:
    """Per demanded skill: pending jobs, holders and the winning technician."""
    demand = (jobs.where((F.col("status") == C.PENDING) & F.col("required_skill").isNotNull())
              .groupBy(F.col("required_skill").alias("skill"))
              .agg(F.count(F.lit(1)).alias("pending_jobs")))
    supply = (technician_skills(technicians).groupBy("skill")
              .agg(F.count(F.lit(1)).alias("holders"),
                   F.min("technician_id").alias("winner_id")))
    return (demand.join(supply, "skill", "left")
            .select("skill", "pending_jobs",
                    F.coalesce("holders", F.lit(0)).cast("long").alias("holders"),
                    "winner_id"))


def format_blocked_matches(jobs: DataFrame, technicians: DataFrame) -> DataFrame:
    """Pending jobs that match nobody exactly but would after trimming and lower-casing.

    Returns ``(job_id, required_skill, technician_id)`` with the lowest id of a
    technician holding a token equal to the skill once both are normalised.
    """
    unmatched = unmatched_jobs(jobs, technicians).where(F.col("required_skill").isNotNull())
    loose = (technician_skills(technicians)
             .groupBy(C.normalized_text("skill").alias("_key"))
             .agg(F.min("technician_id").alias("technician_id")))
    return (unmatched.withColumn("_key", C.normalized_text("required_skill"))
            .join(loose, "_key")
            .select(F.col("id").alias("job_id"), "required_skill", "technician_id"))


def technician_load(jobs: DataFrame, technicians: DataFrame) -> DataFrame:
    """Open jobs (``assigned`` or ``in_progress``) per technician, 0 when none.

    The count is a partial aggregation, so a technician holding most of the
    jobs costs one row per map task before the shuffle.
    """
    load = (jobs.where(F.col("status").isin(C.ASSIGNED, C.IN_PROGRESS))
            .groupBy(F.col("assigned_technician_id").alias("technician_id"))
            .agg(F.count(F.lit(1)).alias("open_jobs")))
    return (technicians.select(F.col("id").alias("technician_id"))
            .join(load, "technician_id", "left")
            .select("technician_id", F.coalesce("open_jobs", F.lit(0)).cast("long").alias("open_jobs")))


def technician_load_after_assign(jobs: DataFrame, technicians: DataFrame) -> DataFrame:
    """Open jobs per technician once ``auto_assign`` has run."""
    return technician_load(auto_assign(jobs, technicians), technicians)


def assign_requests(commands: DataFrame) -> DataFrame:
    """Distinct assign calls with a job id: ``(seq, job_id)``."""
    return (commands.where((F.col("action") == C.ASSIGN) & F.col("job_id").isNotNull())
            .select("seq", "job_id").distinct())


def _answer(calls: DataFrame, code: Column, technician: Column) -> DataFrame:
    """``(seq, job_id, code, detail, technician_id)``; the code is computed once per call."""
    coded = calls.withColumn("code", code.cast("int"))
    c = F.col("code")
    return coded.select("seq", "job_id", "code",
                        F.when(c == 400, F.lit(C.NOT_ASSIGNABLE))
                        .when(c == 404, F.lit(C.NO_MATCH)).alias("detail"),
                        F.when(c == 200, technician).alias("technician_id"))


def answer_calls(jobs: DataFrame, technicians: DataFrame, calls: DataFrame) -> DataFrame:
    """The response to each distinct call ``(seq, job_id)`` against this snapshot.

    Whether a job can be assigned depends on the job alone. So its lowest seq
    is a partial ``min`` over all calls, stored with the job's facts in one row
    per job, and the calls are joined once. Nothing else needs a job's calls
    together, so Spark can split a job that is retried millions of times.
    """
    ensure_checkpoint_dir(jobs.sparkSession)
    first = calls.groupBy("job_id").agg(F.min("seq").alias("_first_seq"))
    facts = _with_winner(
        jobs.select(F.col("id").alias("job_id"), "required_skill",
                    C.is_pending("status").alias("_pending")),
        technicians)
    facts = first.join(facts, "job_id").where("_pending").select("job_id", "_first_seq", "_pending", "_winner")
    calls = calls.join(facts.checkpoint(), "job_id", "left")
    code = (F.when(F.col("_pending").isNull(), F.lit(400))
            .when(F.col("_winner").isNull(), F.lit(404))
            .when(F.col("seq") == F.col("_first_seq"), F.lit(200))
            .otherwise(F.lit(400)))
    return _answer(calls, code, F.col("_winner"))


def assign_outcomes(jobs: DataFrame, technicians: DataFrame, commands: DataFrame) -> DataFrame:
    """The response to each assign call in the log, against this snapshot.

    400 when the job is missing or not pending, 404 when nobody holds its
    skill, else 200 for the job's lowest-seq call and 400 for later ones.
    """
    return answer_calls(jobs, technicians, assign_requests(commands))


def holder_timeline(technicians: DataFrame) -> DataFrame:
    """``(skill, technician_id, created_seq)`` for every holder of every skill.

    ``technicians`` carries ``id``, ``skills`` and ``created_seq``.
    """
    return technicians.select(F.explode(F.array_distinct(C.skill_pieces("skills"))).alias("skill"),
                              F.col("id").alias("technician_id"), "created_seq")


def skill_first_available(technicians: DataFrame) -> DataFrame:
    """Per skill, the earliest-created holder: ``(skill, first_seq, technician_id)``."""
    first = (holder_timeline(technicians).groupBy("skill")
             .agg(F.min(F.struct("created_seq", "technician_id")).alias("_first")))
    return first.select("skill", F.col("_first.created_seq").alias("first_seq"),
                        F.col("_first.technician_id").alias("technician_id"))


def _record_holders(technicians: DataFrame) -> DataFrame:
    """Holders that were the lowest id of their skill when they were created.

    The winner of a skill at time ``s`` is the last such holder created before
    ``s``. Typically a handful per skill, so joining requests to them stays
    small. The running minimum per skill is taken over a global range order,
    so a skill held by a large share of technicians spans many tasks.
    """
    holders = holder_timeline(technicians)
    scanned = running_min_in_group(holders, ["skill"], ["created_seq", "technician_id"],
                                   "technician_id", "_prev_min")
    return (scanned.where(F.col("_prev_min").isNull() | (F.col("technician_id") < F.col("_prev_min")))
            .drop("_prev_min"))


def assign_outcomes_as_of(jobs: DataFrame, technicians: DataFrame, commands: DataFrame) -> DataFrame:
    """Assign responses where each call sees only technicians created before it.

    ``technicians`` holds every technician with its ``created_seq`` (snapshot
    rows and rows added by intake). The first holder of a skill appears at the
    skill's ``first_seq``, and from then on some holder is always visible, so
    a call is answerable exactly when ``first_seq < seq``: calls before that
    get 404, the first answerable call per pending job gets 200 and later ones
    400. The 200 rows alone look up the winner as of their seq.
    """
    first = skill_first_available(technicians).select(
        F.col("skill").alias("required_skill"), "first_seq")
    facts = (jobs.select(F.col("id").alias("job_id"), "required_skill",
                         C.is_pending("status").alias("_pending"))
             .join(first, "required_skill", "left"))
    calls = assign_requests(commands).join(facts, "job_id", "left")
    pending = F.coalesce(F.col("_pending"), F.lit(False))
    visible = F.coalesce(F.col("first_seq") < F.col("seq"), F.lit(False))
    granted = (calls.where(pending & visible).groupBy("job_id", "required_skill")
               .agg(F.min("seq").alias("_first_seq")))
    records = _record_holders(technicians).select(
        F.col("skill").alias("required_skill"), F.col("technician_id").alias("_tid"),
        F.col("created_seq").alias("_created"))
    winners = (granted.join(records, "required_skill")
               .where(F.col("_created") < F.col("_first_seq"))
               .groupBy("job_id", "_first_seq")
               .agg(F.max(F.struct("_created", "_tid")).alias("_w"))
               .select("job_id", "_first_seq", F.col("_w._tid").alias("_winner")))
    calls = calls.join(winners, "job_id", "left")
    code = (F.when(~pending, F.lit(400))
            .when(~visible, F.lit(404))
            .when(F.col("seq") == F.col("_first_seq"), F.lit(200))
            .otherwise(F.lit(400)))
    return _answer(calls, code, F.col("_winner"))


def skill_token_variants(technicians: DataFrame) -> DataFrame:
    """Held skill tokens that collide with another held token once normalised.

    ``(normalized, token, holders)``: each exact token whose trimmed,
    lower-cased form is shared by at least one other distinct exact token,
    with the number of technicians holding it. These collisions are what
    leaves jobs blocked only by formatting.
    """
    tokens = (technician_skills(technicians).groupBy("skill")
              .agg(F.count(F.lit(1)).alias("holders"))
              .withColumn("normalized", C.normalized_text("skill")))
    shared = (tokens.groupBy("normalized").agg(F.count(F.lit(1)).alias("_forms"))
              .where(F.col("_forms") >= 2).select("normalized"))
    return tokens.join(shared, "normalized").select("normalized", F.col("skill").alias("token"), "holders")
