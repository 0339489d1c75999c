"""Likely misspellings among typed values, and the usual spelling of each.

Two values are one edit apart when a character is inserted, removed or
replaced, or two neighbours are swapped. Then leaving out one character of
each, or of the longer one only, makes them equal. So values are joined on the
hashes of all forms with up to one character left out, and never compared
pair by pair. Only values in common use can be suggestions, which keeps one side small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crewflow.functions import columns as C

# How many times more often the usual spelling occurs.
TIMES_AS_USUAL = 10
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def shortened_forms(value: str) -> np.ndarray:
    """Hashes of a text and of each text made by leaving out one of its characters.

    The hash is the sum of ``character * base**place``, so prefix sums give
    all of them at once: what follows the gap moves one place down.
    """
    characters = np.frombuffer(value.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(characters), _BASE, np.uint64)))
    sums = np.append(np.uint64(0), np.cumsum(characters * powers[:-1], dtype=np.uint64))
    forms = sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(_INVERSE)
    return np.unique(np.append(forms, sums[-1])).view(np.int64)


def one_edit_apart(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return (a[at + 1:] == b[at + 1:] or a[at + 1:] == b[at:] or a[at:] == b[at + 1:]
            or a[at:at + 2] == b[at:at + 2][::-1] and a[at + 2:] == b[at + 2:])


def _forms(value: Column) -> Column:
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def forms(values: pa.Array) -> pa.Array:
        return pa.array([shortened_forms(value) for value in values.to_pylist()], pa.list_(pa.int64()))

    return forms(value)


def _apart(a: Column, b: Column) -> Column:
    @F.arrow_udf(T.BooleanType())
    def apart(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(map(one_edit_apart, left.to_pylist(), right.to_pylist()), pa.bool_())

    return apart(a, b)


def typed_values(jobs: DataFrame, technicians: DataFrame) -> DataFrame:
    """``field, value, uses`` of the customers, locations and skills typed in, lower-cased and trimmed; never blank."""
    typed = [jobs.select(F.lit(name).alias("field"), F.col(name).alias("value")) for name in ("customer_name", "location")]
    typed += [jobs.select(F.lit("skill").alias("field"), F.col("required_skill").alias("value")),
              technicians.select(F.lit("skill").alias("field"), F.explode(C.skill_pieces("skills")).alias("value"))]
    everything = typed[0]
    for part in typed[1:]:
        everything = everything.unionByName(part)
    return (everything.select("field", C.normalized_text("value").alias("value")).where(F.col("value") != "")
            .groupBy("field", "value").agg(F.count(F.lit(1)).alias("uses")))


def spelling_suggestions(values: DataFrame) -> DataFrame:
    """``field, value, uses, suggestion, suggestion_uses`` for each value with a far more usual one next to it.

    The most used such value is suggested, and of equals the first in code point order.
    """
    formed = values.withColumn("forms", _forms(F.col("value"))).checkpoint()
    form = F.explode("forms").alias("form")
    usual = (formed.where(F.col("uses") >= TIMES_AS_USUAL)
             .select("field", form, F.col("value").alias("suggestion"), F.col("uses").alias("suggestion_uses")))
    return (formed.select("field", "value", "uses", form).join(usual, ["field", "form"])
            .where(F.col("suggestion_uses") >= TIMES_AS_USUAL * F.col("uses"))
            .select("field", "value", "uses", "suggestion", "suggestion_uses").distinct()
            .where(_apart(F.col("value"), F.col("suggestion")))
            .groupBy("field", "value", "uses")
            .agg(F.min(F.struct(-F.col("suggestion_uses"), "suggestion", "suggestion_uses")).alias("_best"))
            .select("field", "value", "uses", "_best.suggestion", "_best.suggestion_uses"))
