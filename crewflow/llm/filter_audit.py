"""What each of several filters contributes, over every order in which they could run.

Filters remove the documents that fail them. How many a filter removes depends
on which ran before it, and n filters have n! orders. But after any of them,
what is left depends only on the set of filters that ran. So the orders are
paths through the lattice of subsets: a state for each set, an edge for each
filter that runs next.

Documents are counted once per combination of failed filters. From those few
rows follows what each edge removes. Counting the paths forward from the empty
set and backward from the full one tells how many orders use an edge. Its
removals, weighted by that number and summed over a filter's edges, are the
filter's Shapley value times n!, and every order's steps are read from the
same edges.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_WORD_BREAK = r"[ \t\n\x0B\f\r]+"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def text_failures(text: str = "text") -> dict[str, Column]:
    """Filters A to D: too few words, too few different ones, too many capitals, markup characters.

    A null text is taken as empty.
    """
    text = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(text, _WORD_BREAK), lambda word: word != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < 200,
            "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 3 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def path_counts(filters: int) -> tuple[list[int], list[int]]:
    """Per set of filters, as bits of a number: the orders of its members, and of all others after it."""
    full = (1 << filters) - 1
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for state in range(1, full + 1):
        reaching[state] = sum(reaching[state ^ 1 << f] for f in range(filters) if state >> f & 1)
    for state in range(full - 1, -1, -1):
        leaving[state] = sum(leaving[state | 1 << f] for f in range(filters) if not state >> f & 1)
    return reaching, leaving


def _edges(spark: SparkSession, filters: int) -> DataFrame:
    """``state, filter, orders``: each step from a set of filters to one more, and how many orders take it.

    Both the set and the filter are given as bits of a number.
    """
    reaching, leaving = path_counts(filters)
    return spark.createDataFrame(
        [(state, 1 << f, reaching[state] * leaving[state | 1 << f])
         for state in range(1 << filters) for f in range(filters) if not state >> f & 1],
        "state int, filter int, orders long")


def _steps(spark: SparkSession, names: str) -> DataFrame:
    """``filter_order, step, state, filter`` for every order of the filters."""
    rows = []
    for order in permutations(range(len(names))):
        state = 0
        for step, f in enumerate(order, 1):
            rows.append(("".join(names[i] for i in order), step, state, 1 << f))
            state |= 1 << f
    return spark.createDataFrame(rows, "filter_order string, step int, state int, filter int")


def failure_counts(docs: DataFrame, labels: DataFrame, failures: dict[str, Column], part: Column,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``part, mask, documents, good, toxic``: documents per combination of failed filters.

    Bit i of ``mask`` stands for the i-th of ``failures``. The next bit is that
    of the filter against copies, which each document fails whose text a
    smaller id has too. Texts are compared by a 256-bit hash and counted per
    part, mask and label before they meet, so thousands of copies become a few rows.
    """
    bits = [F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(failures.values())]
    text = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    # Repeated rows of a document are counted, then treated as one, so that none is a copy of the other.
    rows = (docs.select(F.col(id_col).alias("doc"), part.alias("part"), text.alias("text"),
                        reduce(Column.__add__, bits, F.lit(0)).alias("mask"))
            .groupBy("doc", "part", "text", "mask").agg(F.count(F.lit(1)).alias("n")))
    marks = (labels.groupBy(F.col("doc_id").alias("doc"))
             .agg(F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
                  F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")))
    held = (rows.join(marks, "doc", "left").na.fill(0, ["good", "toxic"])
            .groupBy("text", "part", "mask", "good", "toxic")
            .agg(F.sum("n").alias("n"), F.min("doc").alias("first"), F.min_by("n", "doc").alias("n_first")))
    held = held.withColumn("original", F.min("first").over(Window.partitionBy("text")))
    # Without any id there is no smaller one: then all rows are originals.
    originals = (F.when(F.col("original").isNull(), F.col("n"))
                 .when(F.col("first") == F.col("original"), F.col("n_first")).otherwise(0))
    copy_bit = 1 << len(failures)
    split = F.inline(F.array(F.struct(F.col("mask"), originals.alias("n")),
                             F.struct((F.col("mask") + copy_bit).alias("mask"), (F.col("n") - originals).alias("n"))))
    return (held.select("part", "good", "toxic", split).where(F.col("n") > 0)
            .groupBy("part", "mask")
            .agg(F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"),
                 F.sum(F.col("n") * F.col("toxic")).alias("toxic")))


def audit(counts: DataFrame, names: str) -> DataFrame:
    """Every step of every order of the filters, per part, from the rows of ``failure_counts``.

    ``names`` has a letter for each bit of the mask. ``kept`` documents are left
    after the step and ``removed`` ones go in it; ``redundant`` ones fail its
    filter but went before; ``unique_fails`` fail no other filter. ``shapley``
    sums what the filter removes over all orders. Without documents there are no parts, and so no rows.
    """
    spark = counts.sparkSession
    own, before, mask = F.col("filter"), F.col("state"), F.col("mask")
    fails, gone = mask.bitwiseAND(own) != 0, mask.bitwiseAND(before) != 0

    def total(condition: Column, column: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("long")

    # One row per edge, holding what it does to each of the possible masks.
    masks = F.explode(F.sequence(F.lit(0), F.lit((1 << len(names)) - 1))).alias("mask")
    edges = _edges(spark, len(names)).select("*", masks)
    removed = (counts.join(F.broadcast(edges), "mask").groupBy("part", "state", "filter", "orders")
               .agg(total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"),
                    total(fails & gone).alias("redundant"), total(mask == own).alias("unique_fails"),
                    total(fails & ~gone, "good").alias("good_lost"), total(fails & ~gone, "toxic").alias("toxic_lost")))
    own_edges = Window.partitionBy("part", "filter")
    return (removed.withColumn("shapley", F.sum(F.col("orders") * F.col("removed")).over(own_edges))
            .join(F.broadcast(_steps(spark, names)), ["state", "filter"])
            .select("part", "filter_order", "step", *COUNTS, "shapley"))


def audit_documents(docs: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """``audit`` of the text filters A to D and of E, which removes copies, per value of ``part_col``.

    A null part is the empty string. Documents without an id come after all others.
    """
    part = F.coalesce(F.col(part_col), F.lit(""))
    return audit(failure_counts(docs, labels, text_failures(), part), "ABCDE")
