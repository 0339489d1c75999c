"""Assignment jobs: who gets each pending job, and what the assign call answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewflow.functions import columns as C
from crewflow.operators import balancing, intake, matching, nearest, routing, spelling, staffing
from crewflow.session import new_output_dir
from crewflow.sources.storage import write_version
from crewflow.sources.tables import Tables


def auto_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign every pending job to its skill's winner and publish the new jobs table.

    The flagship dispatch run: one assign call per job against the snapshot.
    The result is written as a new version of the jobs table and read back.
    """
    t = Tables(spark, tables_dir)
    assigned = matching.auto_assign(t.jobs, t.technicians)
    return write_version(assigned, new_output_dir(spark, "jobs"))


def technician_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each technician's distinct skill tokens as matching sees them."""
    return matching.technician_skills(Tables(spark, tables_dir).technicians)


def first_qualified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The technician who wins every job of each skill."""
    return matching.first_qualified(Tables(spark, tables_dir).technicians)


def assignment_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pending job paired with every technician able to take it."""
    t = Tables(spark, tables_dir)
    return matching.assignment_candidates(t.jobs, t.technicians)


def unmatched_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending jobs that no technician can take."""
    t = Tables(spark, tables_dir)
    return matching.unmatched_jobs(t.jobs, t.technicians)


def unmatched_skill_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required skills that leave pending jobs without a technician, for hiring."""
    t = Tables(spark, tables_dir)
    return matching.unmatched_skill_demand(t.jobs, t.technicians)


def skill_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per demanded skill: pending jobs, qualified technicians and the winner."""
    t = Tables(spark, tables_dir)
    return matching.skill_coverage(t.jobs, t.technicians)


def format_blocked_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending jobs blocked only by case or surrounding white space in skills."""
    t = Tables(spark, tables_dir)
    return matching.format_blocked_matches(t.jobs, t.technicians)


def technician_load_after_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open jobs per technician after the auto-assign run."""
    t = Tables(spark, tables_dir)
    return matching.technician_load_after_assign(t.jobs, t.technicians)


def assign_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer each assign call in the command log against the snapshot; write the answers."""
    t = Tables(spark, tables_dir)
    outcomes = matching.assign_outcomes(t.jobs, t.technicians, t.commands)
    return write_version(outcomes, new_output_dir(spark, "assign_outcomes"))


def _technicians_over_time(t: Tables) -> DataFrame:
    """Snapshot technicians plus those created by later valid requests."""
    added = intake.new_technicians(t.technicians, t.technician_requests)
    return (t.technicians.select("id", "skills", "created_seq")
            .unionByName(added.select("id", "skills", "created_seq")))


def assign_outcomes_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer assign calls seeing only technicians created before each call; write them."""
    t = Tables(spark, tables_dir)
    outcomes = matching.assign_outcomes_as_of(t.jobs, _technicians_over_time(t), t.commands)
    return write_version(outcomes, new_output_dir(spark, "assign_outcomes_as_of"))


def skill_first_available(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each skill first became available, and from whom."""
    return matching.skill_first_available(_technicians_over_time(Tables(spark, tables_dir)))


def skill_token_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill tokens that differ from another held token only by case or white space."""
    return matching.skill_token_variants(Tables(spark, tables_dir).technicians)


def balanced_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give every pending job to a holder of its skill so that work is spread evenly; publish the new jobs table."""
    t = Tables(spark, tables_dir)
    assigned = write_version(balancing.balanced_assign(t.jobs, t.technicians), new_output_dir(spark, "jobs"))
    pending = t.jobs.where(F.col("status") == C.PENDING).select("id")
    # Pending jobs that nobody can do keep the technician they named before, who is not given the job.
    return (assigned.join(pending, "id", "left_semi")
            .select(F.col("id").alias("job_id"),
                    F.when(F.col("status") == C.ASSIGNED, F.col("assigned_technician_id")).alias("technician_id")))


def nearest_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give every pending job to the nearest holder of its skill; publish the new jobs table and the distances."""
    t = Tables(spark, tables_dir)
    found = write_version(nearest.nearest_holders(t.jobs, t.technicians, t.positions, t.job_sites),
                          new_output_dir(spark, "nearest_technicians"))
    write_version(nearest.assign_nearest(t.jobs, found), new_output_dir(spark, "jobs"))
    return found


def autoroute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put each technician's assigned jobs of a day into a short visiting order."""
    t = Tables(spark, tables_dir)
    return routing.daily_routes(t.jobs, t.job_sites)


def standby_crew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A small crew that can still take every pending job the whole roster can."""
    t = Tables(spark, tables_dir)
    return staffing.standby_crew(t.jobs, t.technicians)


def spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely misspellings among the skills, customers and locations typed in, with the usual spelling."""
    t = Tables(spark, tables_dir)
    return spelling.spelling_suggestions(spelling.typed_values(t.jobs, t.technicians))
