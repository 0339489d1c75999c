"""Global order without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves the whole table into
one task. The two helpers here give the same answers with the work spread:

1. Range-partition the rows on the order key (Spark samples the key to pick
   balanced boundaries), sort within each partition and number the rows.
2. Checkpoint that numbering, so both branches below and any retry after a
   lost executor see the same partitions.
3. Summarise each partition into one row (a count or a maximum), carry the
   summaries across partitions on that tiny table, and broadcast it back.
   The broadcast has one row per partition, a size fixed by configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewflow.session import ensure_checkpoint_dir

PARTITION = _PART = "_crewflow_part"
_ROW = "_crewflow_row"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ordered_partitions(df: DataFrame, order_cols: list[str], partitions: int | None,
                        with_row_number: bool) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    n = _partitions(df, partitions)
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    extra = [F.spark_partition_id().alias(_PART)]
    if with_row_number:
        # monotonically_increasing_id is partition_index * 2^33 + row_index;
        # after the sort its low bits are the row's place in its partition.
        extra.append((F.monotonically_increasing_id()
                      - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias(_ROW))
    return ordered.select("*", *extra).checkpoint(eager=True)


def sorted_by_range(df: DataFrame, order_cols: list[str], partitions: int | None = None) -> DataFrame:
    """The rows sorted by ``order_cols`` over all partitions, with ``PARTITION``, the number of each row's own.

    The result is stored, so it keeps its partitions and their order however often it is read.
    """
    return _ordered_partitions(df, order_cols, partitions, with_row_number=False)


def global_rank(df: DataFrame, order_cols: list[str], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... by ascending ``order_cols``, gap-free.

    Ties on ``order_cols`` are numbered in an arbitrary but fixed order, so
    pass a unique key (add tie-breaking columns) when the order must be total.
    """
    numbered = _ordered_partitions(df, order_cols, partitions, with_row_number=True)
    sizes = numbered.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), _PART)
            .withColumn(rank_col, F.col("_offset") + F.col(_ROW) + F.lit(1))
            .drop(_PART, _ROW, "_offset"))


def running_max(df: DataFrame, order_cols: str | list[str], value_col: str, out_col: str,
                inclusive: bool = False, partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows earlier in ``order_cols``.

    With ``inclusive`` the row itself counts. The order should be total;
    among equal keys the result follows an arbitrary fixed order. The first
    row gets null unless ``inclusive``.
    """
    order = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    parts = _ordered_partitions(df, order, partitions, with_row_number=False)
    maxima = parts.groupBy(_PART).agg(F.max(value_col).alias("_part_max"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = maxima.select(_PART, F.max("_part_max").over(before).alias("_carried"))
    upto = Window.currentRow if inclusive else -1
    local = (Window.partitionBy(_PART).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, upto))
    return (parts.withColumn("_local", F.max(value_col).over(local))
            .join(F.broadcast(carried), _PART)
            .withColumn(out_col, F.greatest("_local", "_carried"))
            .drop(_PART, "_local", "_carried"))


def first_at_or_above(records: DataFrame, value_col: str, payload_col: str,
                      probes: DataFrame, probe_col: str, out_col: str) -> DataFrame:
    """For each probe, the smallest record payload among records valued at least the probe.

    ``value_col`` and ``probe_col`` are comparable longs, ``payload_col`` a
    long. Records and probes are merged into one descending order (records
    first on ties) and a running minimum is carried along it, so no probe is
    ever paired with the records it does not need: the lookup is a sort, not
    a range join. Probes with no such record get null.
    """
    rec = records.select(F.negative(F.col(value_col)).alias("_key"), F.lit(0).alias("_kind"),
                         F.negative(F.col(payload_col)).alias("_neg"),
                         F.lit(None).cast("long").alias("_probe_id"))
    ensure_checkpoint_dir(probes.sparkSession)
    # The probe ids are generated, so fix them once; both uses read the same ids.
    keyed = probes.withColumn("_probe_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    prb = keyed.select(F.negative(F.col(probe_col)).alias("_key"), F.lit(1).alias("_kind"),
                       F.lit(None).cast("long").alias("_neg"), "_probe_id")
    scanned = running_max(rec.unionByName(prb), ["_key", "_kind"], "_neg", "_best", inclusive=True)
    found = (scanned.where(F.col("_kind") == 1)
             .select("_probe_id", F.negative(F.col("_best")).alias(out_col)))
    return keyed.join(found, "_probe_id").drop("_probe_id")


# --- scans within groups, over a global range order --------------------------
#
# A window partitioned by a group key sorts each group in one task, so a
# group holding a third of the rows becomes a third of the job in one task.
# Range-partitioning on (group, order...) instead lets a hot group span many
# partitions. Within a partition the window runs on (partition, group); what
# a group carries across partition boundaries comes from a table with one
# row per (partition, group) that appears there, which stays small because a
# group that spans many partitions contributes one row to each.

def _grouped_partitions(df: DataFrame, group_cols: list[str], order_cols: list[str],
                        partitions: int | None) -> DataFrame:
    return _ordered_partitions(df, [*group_cols, *order_cols], partitions, with_row_number=False)


def neighbour_in_group(df: DataFrame, group_cols: list[str], order_cols: list[str],
                       value_col: str, out_col: str, following: bool = False,
                       partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = ``value_col`` of the previous row in the group (``lag``).

    With ``following``, of the next row instead (``lead``). The order within
    each group should be total. Rows without such a neighbour get null.
    """
    parts = _grouped_partitions(df, group_cols, order_cols, partitions)
    within = Window.partitionBy(_PART, *group_cols).orderBy(*order_cols)
    shift = F.lead if following else F.lag
    local = (parts.withColumn("_local", shift(value_col).over(within))
             .withColumn("_at_edge", shift(F.lit(1)).over(within).isNull()))
    # The group's row nearest to each partition edge: its first row in the
    # partition (what the previous partition leads into) or its last row
    # (what the next partition lags from).
    edge = F.min if following else F.max
    edges = (parts.groupBy(_PART, *group_cols)
             .agg(edge(F.struct(*order_cols, F.col(value_col).alias("_v"))).alias("_edge"))
             .select(_PART, *group_cols, F.col("_edge._v").alias("_edge_v")))
    across = Window.partitionBy(*group_cols).orderBy(_PART)
    carried = edges.select(_PART, *group_cols, shift("_edge_v").over(across).alias("_carried"))
    return (local.join(carried, [_PART, *group_cols], "left")
            .withColumn(out_col, F.when(F.col("_at_edge"), F.col("_carried")).otherwise(F.col("_local")))
            .drop(_PART, "_local", "_at_edge", "_carried"))


def running_min_in_group(df: DataFrame, group_cols: list[str], order_cols: list[str],
                         value_col: str, out_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = min of ``value_col`` over earlier rows of the same group."""
    parts = _grouped_partitions(df, group_cols, order_cols, partitions)
    earlier = (Window.partitionBy(_PART, *group_cols).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = parts.withColumn("_local", F.min(value_col).over(earlier))
    mins = parts.groupBy(_PART, *group_cols).agg(F.min(value_col).alias("_part_min"))
    before = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = mins.select(_PART, *group_cols, F.min("_part_min").over(before).alias("_carried"))
    return (local.join(carried, [_PART, *group_cols], "left")
            .withColumn(out_col, F.least("_local", "_carried"))
            .drop(_PART, "_local", "_carried"))
