"""Mixing sources to target weights by repeating and thinning documents.

Each source gets a target number of words. Its rate is the target over the
words it has. A document is taken ``floor(rate)`` times, and once more if a
number drawn from the hash of its id falls below the rate's fraction. The
table of sources is all that is aggregated: texts are neither shuffled nor
joined back, so the mix is a single pass over the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewflow.session import ensure_checkpoint_dir

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SEED = 29
# Seeds tried for each source; the one whose draws come nearest to the target is used.
SEEDS_TRIED = 32
# A table of more sources than this is joined by shuffling instead of being sent to every executor.
BROADCAST_SOURCES = 100_000

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target, rate`` from rows of ``source, size``.

    Sources in code point order, null last, weigh ``weights``, repeating. They
    share the total size by weight, but none gets more than ``max_repeats``
    times what it has; what that leaves over is shared again by weight. With
    sources ordered by how soon they reach their limit, the level at which all
    others end is the highest one found along that order.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
             / F.sum("weight").over(onwards))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("level", level)
            .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target",
                    F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                    .otherwise(F.lit(0.0)).alias("rate")))


def _copies(key: Column, rate: Column, seed: Column | int) -> Column:
    """Whole copies of the rate, and one more with the probability of its fraction."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    draw = F.shiftrightunsigned(F.xxhash64(key, seed), 11) * F.lit(2.0 ** -53)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def _join_sources(rows: DataFrame, sources: DataFrame, source_col: str, count: int) -> DataFrame:
    side = sources.withColumnRenamed("source", "_mix_source")
    side = F.broadcast(side) if count <= BROADCAST_SOURCES else side
    return rows.join(side, F.col(source_col).eqNullSafe(F.col("_mix_source")), "left").drop("_mix_source")


def source_rates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                 weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> tuple[DataFrame, int]:
    """``source, source_size, target, rate, seed`` per source, stored, and the number of sources.

    Any seed gives each document its extra copy with the same probability. Of
    ``SEEDS_TRIED`` seeds, a source uses the one with which its documents'
    words add up nearest to the target.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size")).checkpoint()
    targets = source_targets(sizes, weights, max_repeats).checkpoint()
    count = targets.count()
    taken = [F.sum(F.col("size") * _copies(F.col("id"), F.col("rate"), SEED + i)).alias(f"_{i}")
             for i in range(SEEDS_TRIED)]
    distance = F.array_min(F.array(*(
        F.struct(F.abs(F.col(f"_{i}") - F.col("target")).alias("off"), F.lit(SEED + i).alias("seed"))
        for i in range(SEEDS_TRIED))))
    chosen = (_join_sources(sizes, targets, "source", count)
              .groupBy("source", "source_size", "target", "rate").agg(*taken)
              .select("source", "source_size", "target", "rate", distance["seed"].alias("seed")))
    return chosen.checkpoint(), count


def with_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Every document's id, ``size``, ``source_size``, ``target`` and number of ``copies`` in the mix.

    A null text has size 0, a null source is a source of its own, and rows
    with the same id are taken equally often.
    """
    rates, count = source_rates(docs, id_col, text_col, source_col, weights, max_repeats)
    rows = docs.select(F.col(id_col), F.col(source_col).alias("_own"), word_count(F.col(text_col)).alias("size"))
    return (_join_sources(rows, rates, "_own", count)
            .select(id_col, "size", "source_size", "target", _copies(F.col(id_col), F.col("rate"), F.col("seed"))
                    .alias("copies")))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: each document as often as it is taken, with its columns unchanged."""
    rates, count = source_rates(docs, id_col, text_col, source_col, weights, max_repeats)
    rates = rates.select(F.col("source"), F.struct("rate", "seed").alias("_mix"))
    joined = _join_sources(docs, rates, source_col, count)
    copies = _copies(F.col(id_col), F.col("_mix.rate"), F.col("_mix.seed"))
    return (joined.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies)))
            .drop("_copy", "_mix"))
