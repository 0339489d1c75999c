"""A small standby crew that can take every job the whole roster can.

Technicians are picked greedily, each for the most jobs not yet covered. One
pick changes the worth only of those who share a skill with it. So everybody
who is worth more than all of these can be picked at once: nothing that is
picked before them changes their worth. A round does this for the whole roster, and few rounds are needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewflow.functions import columns as C
from crewflow.operators.matching import technician_skills
from crewflow.operators.ordering import global_rank


def standby_crew(jobs: DataFrame, technicians: DataFrame) -> DataFrame:
    """``pick, technician_id, jobs``: the crew in the order of picking, with the pending jobs that each adds.

    Ties go to the lower id. Jobs that nobody can do are not covered.
    """
    demand = (jobs.where((F.col("status") == C.PENDING) & F.col("required_skill").isNotNull())
              .groupBy(F.col("required_skill").alias("skill")).agg(F.count(F.lit(1)).alias("jobs")))
    still_open = technician_skills(technicians).join(demand, "skill").checkpoint()
    picks = []
    while not still_open.isEmpty():
        worth = F.struct(F.sum("jobs").over(Window.partitionBy("technician_id")).alias("jobs"),
                         (-F.col("technician_id")).alias("id"))
        valued = still_open.select("skill", "technician_id", worth.alias("worth"))
        best = valued.groupBy("skill").agg(F.max("worth").alias("best"))
        picked = (valued.join(best, "skill").groupBy("technician_id")
                  .agg(F.every(F.col("worth") == F.col("best")).alias("leads"), F.max("worth.jobs").alias("jobs"))
                  .where("leads").select("technician_id", "jobs").checkpoint())
        picks.append(picked)
        covered = still_open.join(picked.select("technician_id"), "technician_id", "left_semi").select("skill")
        still_open = still_open.join(covered.distinct(), "skill", "left_anti").checkpoint()
    if not picks:
        return still_open.select(F.lit(0).alias("pick"), "technician_id", "jobs")
    crew = reduce(DataFrame.unionByName, picks).withColumn("order", -F.col("jobs"))
    return (global_rank(crew, ["order", "technician_id"], "pick")
            .select(F.col("pick").cast("int").alias("pick"), "technician_id", "jobs"))
