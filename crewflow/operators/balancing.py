"""Spreads pending jobs evenly over the technicians who can do them.

Jobs with the same skill are interchangeable, so what has to be found is how
many jobs of each skill each of its holders takes. That table has a row for
each technician and skill, however many jobs there are.

Levelling a skill gives its jobs to its least loaded holders until they are
even. Technicians hold several skills, so doing this for one skill disturbs
others, and it is repeated until no job could go to a clearly freer colleague.
Every step brings loads closer together, so this ends. Technicians are dealt
into regions of bounded size, each levelled in one task. A technician joins
the region of the skill in which loads differ most, and a skill with more
holders than a region takes is dealt over several, anew in each pass.

At the end jobs and places are numbered in skill order. Job n gets place n,
so a skill that most jobs need is spread like any other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewflow.functions import columns as C
from crewflow.operators.matching import technician_skills
from crewflow.operators.ordering import global_rank

# By how much a load may exceed that of another holder: so many jobs, or this share of the smaller load.
SLACK_JOBS, SLACK_SHARE = 1, 0.05
REGION_TECHNICIANS = 20_000

_PLACES = "skill string, technician_id long, holders long, before long, given long"


def fill_evenly(loads: np.ndarray, jobs: int) -> np.ndarray:
    """Jobs to add to each load so that the lowest ones end up even, to within one."""
    order = np.argsort(loads, kind="stable")
    ordered = loads[order]
    sums = np.cumsum(ordered) + jobs
    takers = int(np.count_nonzero(sums > ordered * np.arange(1, len(loads) + 1)))
    added = np.zeros(len(loads), np.int64)
    if takers:
        level, rest = divmod(int(sums[takers - 1]), takers)
        added[order[:takers]] = level + (np.arange(takers) < rest) - ordered[:takers]
    return added


def level_region(places: pd.DataFrame) -> pd.DataFrame:
    """The same places with ``given`` levelled skill by skill, until no skill has uneven holders.

    It aims at half the allowed share, to leave some room between regions.
    """
    who, given = pd.factorize(places["technician_id"])[0], places["given"].to_numpy(np.int64, copy=True)
    loads = np.zeros(who.max() + 1, np.int64)
    loads[who] = places["before"]
    np.add.at(loads, who, given)
    skills = [rows for rows in places.groupby("skill").indices.values() if given[rows].any() and len(rows) > 1]
    uneven = True
    while uneven:
        uneven = False
        for rows in skills:
            own = loads[who[rows]]
            low, high = own.min(), own[given[rows] > 0].max()
            if high - low > max(SLACK_JOBS, low * SLACK_SHARE / 2):
                others = own - given[rows]
                given[rows] = fill_evenly(others, int(given[rows].sum()))
                loads[who[rows]] = others + given[rows]
                uneven = True
    return places.assign(given=given)


def _first_places(jobs: DataFrame, technicians: DataFrame) -> DataFrame:
    """A row for each demanded skill of each technician, with the skill's jobs dealt evenly."""
    demand = (jobs.where((F.col("status") == C.PENDING) & F.col("required_skill").isNotNull())
              .groupBy(F.col("required_skill").alias("skill")).agg(F.count(F.lit(1)).alias("jobs")))
    before = (jobs.where(F.col("status").isin(C.ASSIGNED, C.IN_PROGRESS))
              .groupBy(F.col("assigned_technician_id").alias("technician_id")).agg(F.count(F.lit(1)).alias("before")))
    ranked = global_rank(technician_skills(technicians).join(demand, "skill"), ["skill", "technician_id"], "rank")
    holders = ranked.groupBy("skill").agg(F.count(F.lit(1)).alias("holders"), F.min("rank").alias("first"))

    def share(place: Column) -> Column:
        return F.floor(place * F.col("jobs") / F.col("holders"))

    place = F.col("rank") - F.col("first")
    return (ranked.join(holders, "skill").join(before, "technician_id", "left")
            .select("skill", "technician_id", "holders", F.coalesce("before", F.lit(0)).alias("before"),
                    (share(place + 1) - share(place)).cast("long").alias("given")))


def _with_region(places: DataFrame, skills: DataFrame, regions: int, turn: int, size: int) -> DataFrame:
    """Each technician's region in this pass, chosen by the skill whose holders differ most."""
    salt = F.pmod(F.xxhash64("technician_id", F.lit(turn)), F.ceil(F.col("holders") / size))
    luck = F.pmod(F.xxhash64("technician_id", "skill", F.lit(turn)), F.lit(1000)) + 1
    region = F.pmod(F.xxhash64("skill", salt), F.lit(regions))
    everyone = Window.partitionBy("technician_id")
    return (places.join(skills.select("skill", (F.greatest(F.col("high") - F.col("low"), F.lit(0)) + 1).alias("gap")), "skill")
            .withColumn("region", F.max_by(region, F.struct(F.col("gap") * luck, "skill")).over(everyone)).drop("gap"))


def balanced_places(jobs: DataFrame, technicians: DataFrame, region_size: int = REGION_TECHNICIANS) -> DataFrame:
    """``skill, technician_id, given``: how many pending jobs of each skill each holder takes."""
    places = _first_places(jobs, technicians).checkpoint()
    regions = -(-places.select("technician_id").distinct().count() // region_size)
    turn = 0
    while True:
        load = F.col("before") + F.sum("given").over(Window.partitionBy("technician_id"))
        skills = (places.withColumn("load", load).groupBy("skill")
                  .agg(F.min("load").alias("low"), F.max(F.when(F.col("given") > 0, F.col("load"))).alias("high"))
                  .checkpoint())
        uneven = F.col("high") - F.col("low") > F.greatest(F.lit(SLACK_JOBS), F.col("low") * SLACK_SHARE)
        if skills.where(uneven).isEmpty():
            return places.select("skill", "technician_id", "given")
        turn += 1
        places = (_with_region(places, skills, regions, turn, region_size).groupBy("region")
                  .applyInPandas(lambda rows: level_region(rows.drop(columns="region")), _PLACES).checkpoint())


def balanced_assign(jobs: DataFrame, technicians: DataFrame, region_size: int = REGION_TECHNICIANS) -> DataFrame:
    """The jobs table with every pending job that somebody can do assigned, and work spread evenly.

    A technician's load is the jobs with status assigned or in_progress that
    name them, and those given out here. It exceeds that of another holder of
    a given job's skill by at most one job or 5 % of the smaller load.
    """
    places = (balanced_places(jobs, technicians, region_size).where(F.col("given") > 0)
              .select("skill", "technician_id", F.explode(F.sequence(F.lit(1), "given")).alias("copy")))
    places = global_rank(places, ["skill", "technician_id", "copy"], "place").select("place", "technician_id")
    held = technician_skills(technicians).select(F.col("skill").alias("required_skill")).distinct()
    taken = (jobs.where(F.col("status") == C.PENDING).select("id", "required_skill")
             .join(held, "required_skill", "left_semi"))
    given = (global_rank(taken, ["required_skill", "id"], "place").join(places, "place")
             .select("id", F.col("technician_id").alias("_given")))
    return with_given_technicians(jobs, given)


def with_given_technicians(jobs: DataFrame, given: DataFrame) -> DataFrame:
    """The jobs table after assigning the jobs of ``id, _given`` to those technicians."""
    takes = F.col("_given").isNotNull()
    return (jobs.join(given, "id", "left")
            .select("id", "customer_name", "location", "required_skill",
                    F.when(takes, F.lit(C.ASSIGNED)).otherwise(F.col("status")).alias("status"),
                    F.when(takes, F.col("_given")).otherwise(F.col("assigned_technician_id"))
                    .alias("assigned_technician_id"), "time_window_start", "created_seq"))
