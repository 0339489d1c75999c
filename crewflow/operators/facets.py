"""Filter-dialog facets: options, values, filters and dispatcher selections.

A selection is three lists (regions, job types, technician names). A job
passes when, for every non-empty list, its value is in the list: OR within
a facet, AND across facets. Names select technicians, so namesakes all
match. Null never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewflow.functions import columns as C
from crewflow.operators.ordering import global_rank

REGION = "region"
JOB_TYPE = "job_type"
TECHNICIAN = "technician"
FACETS = (REGION, JOB_TYPE, TECHNICIAN)


def technician_options(technicians: DataFrame) -> DataFrame:
    """``(position, name)``: every technician name in id order, namesakes kept."""
    # The name breaks ties, so a repeated id still gives a fixed order.
    ranked = global_rank(technicians.select("id", "name"), ["id", "name"], "position")
    return ranked.select("position", "name")


def namesake_technicians(technicians: DataFrame) -> DataFrame:
    """Names held by two or more technicians, with their ids ascending."""
    return (technicians.where(F.col("name").isNotNull())
            .groupBy("name")
            .agg(F.array_sort(F.collect_list("id")).alias("ids"),
                 F.count(F.lit(1)).alias("technicians"))
            .where(F.col("technicians") >= 2))


def facet_values(jobs: DataFrame) -> DataFrame:
    """Distinct ``(facet, item)``: regions from locations, job types from skills."""
    pairs = F.array(
        F.struct(F.lit(REGION).alias("facet"), F.col("location").alias("item")),
        F.struct(F.lit(JOB_TYPE).alias("facet"), F.col("required_skill").alias("item")))
    return (jobs.select(F.inline(pairs))
            .where(F.col("item").isNotNull())
            .distinct())


def facet_filter(jobs: DataFrame, technicians: DataFrame, regions: list[str],
                 job_types: list[str], names: DataFrame | list[str]) -> DataFrame:
    """Jobs passing one selection, with the six public columns.

    ``regions`` and ``job_types`` are literal lists. ``names`` is a list or a
    one-column DataFrame of names; an empty one does not restrict. Names map
    to technician ids with a join, and jobs keep those whose technician id is
    among them (a semi join).
    """
    out = jobs
    if regions:
        out = out.where(F.col("location").isin(list(regions)))
    if job_types:
        out = out.where(F.col("required_skill").isin(list(job_types)))
    out = out.select(*C.PUBLIC_JOB_COLUMNS)
    if isinstance(names, list):
        if not names:
            return out
        chosen = technicians.where(F.col("name").isin(names))
        return (out.join(chosen.select(F.col("id").alias("assigned_technician_id")),
                         "assigned_technician_id", "left_semi")
                .select(*C.PUBLIC_JOB_COLUMNS))
    name_set = names.select(F.col(names.columns[0]).alias("name")).where(F.col("name").isNotNull())
    ids = (technicians.join(name_set.distinct(), "name", "left_semi")
           .select(F.col("id").alias("assigned_technician_id")))
    # An empty name list leaves the facet unrestricted; its row count is a
    # scalar subquery, evaluated once.
    no_names = name_set.select(F.count(F.lit(1))).scalar() == 0
    return (out.join(ids.distinct().withColumn("_named", F.lit(True)), "assigned_technician_id", "left")
            .where(no_names | F.col("_named").isNotNull())
            .select(*C.PUBLIC_JOB_COLUMNS))


def _counted_clicks(toggles: DataFrame) -> DataFrame:
    # Redelivered clicks are exact copies of the original row.
    return toggles.where(F.col("item").isNotNull()).distinct()


def selected_items(toggles: DataFrame) -> DataFrame:
    """``(user_id, facet, item, last_seq, selected)`` per clicked item.

    A click adds an absent item and removes a present one, so an item is
    selected after an odd number of clicks; ``last_seq`` orders the selection.
    """
    return (_counted_clicks(toggles)
            .groupBy("user_id", "facet", "item")
            .agg(F.count(F.lit(1)).alias("_clicks"), F.max("seq").alias("last_seq"))
            .select("user_id", "facet", "item", "last_seq",
                    (F.col("_clicks") % 2 == 1).alias("selected")))


def current_selections(toggles: DataFrame) -> DataFrame:
    """Each dispatcher's selection per facet, items in order of their last click."""
    items = selected_items(toggles)
    kept = F.when(F.col("selected"), F.struct("last_seq", "item"))
    return (items.groupBy("user_id", "facet")
            .agg(F.array_sort(F.collect_list(kept)).alias("_picked"))
            .select("user_id", "facet", F.transform("_picked", lambda s: s["item"]).alias("items")))


def user_visible_jobs(toggles: DataFrame, jobs: DataFrame, technicians: DataFrame) -> DataFrame:
    """``(user_id, visible_jobs)``: how many jobs each dispatcher's selection shows.

    Jobs are first reduced to counts per cell (location, required_skill,
    technician name), and these to counts for every subset of the three. A user
    reads only the counts for the facets they restrict, so one who picks
    regions reads one row per region. With several facets, the user reaches the
    cells through the one whose selected values cover the fewest, and the
    others are tested against their selection arrays. Users without any restriction see every
    job. No user is paired with every job, and a user who also selected a
    rare value never expands through a common one.
    """
    chosen = (selected_items(toggles).where(F.col("selected") & F.col("facet").isin(*FACETS))
              .select("user_id", "facet", "item"))
    arrays = (chosen.groupBy("user_id")
              .agg(*[F.collect_set(F.when(F.col("facet") == f, F.col("item"))).alias(f) for f in FACETS]))
    # As in grouping_id(), a bit is set for each facet that is left out.
    left_out = sum((F.size(f) == 0).cast("long") * bit for f, bit in zip(FACETS, (4, 2, 1)))
    chosen = chosen.join(arrays.select("user_id", left_out.alias("_left_out")), "user_id")
    names = technicians.select(F.col("id").alias("assigned_technician_id"),
                               F.col("name").alias("_tech_name"))
    cells = (jobs.join(names, "assigned_technician_id", "left")
             .groupBy("location", "required_skill", "_tech_name")
             .agg(F.count(F.lit(1)).alias("_count"))
             .cube("location", "required_skill", "_tech_name")
             .agg(F.sum("_count").alias("_jobs"), F.grouping_id().alias("_left_out")))
    by_value = cells.select(
        F.inline(F.array(
            F.struct(F.lit(REGION).alias("facet"), F.col("location").alias("item")),
            F.struct(F.lit(JOB_TYPE).alias("facet"), F.col("required_skill").alias("item")),
            F.struct(F.lit(TECHNICIAN).alias("facet"), F.col("_tech_name").alias("item")))),
        "location", "required_skill", "_tech_name", "_left_out", "_jobs").where(F.col("item").isNotNull())
    value_cells = by_value.groupBy("_left_out", "facet", "item").agg(F.count(F.lit(1)).alias("_cells"))
    facet_sizes = (chosen.join(value_cells, ["_left_out", "facet", "item"], "left")
                   .groupBy("user_id", "facet")
                   .agg(F.sum(F.coalesce("_cells", F.lit(0))).alias("_size")))
    narrowest = (facet_sizes.groupBy("user_id")
              .agg(F.min(F.struct("_size", "facet")).alias("_d"))
              .select("user_id", F.col("_d.facet").alias("facet")))
    probes = chosen.join(narrowest, ["user_id", "facet"])

    def passes(f: str, value: str):
        return (F.size(F.col(f)) == 0) | F.coalesce(F.array_contains(F.col(f), F.col(value)), F.lit(False))

    matched = (probes.join(by_value, ["_left_out", "facet", "item"]).join(arrays, "user_id")
               .where(passes(REGION, "location") & passes(JOB_TYPE, "required_skill")
                      & passes(TECHNICIAN, "_tech_name"))
               .groupBy("user_id").agg(F.sum("_jobs").alias("_visible")))
    total = jobs.select(F.count(F.lit(1))).scalar()
    restricted = narrowest.select("user_id", F.lit(True).alias("_restricted"))
    return (toggles.select("user_id").distinct()
            .join(restricted, "user_id", "left")
            .join(matched, "user_id", "left")
            .select("user_id",
                    F.when(F.col("_restricted").isNull(), total)
                    .otherwise(F.coalesce("_visible", F.lit(0))).cast("long").alias("visible_jobs")))
