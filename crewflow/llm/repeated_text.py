"""Removal of every stretch of bytes that occurred before in the corpus.

A string of ``length`` bytes is a repeat if it also starts earlier, in a
document with a smaller id or further up in the same one. All bytes under
repeats are removed.

Comparing the strings at all positions would move many times the corpus. So
each string is represented by an anchor, the least hash among the short strings
in it, which depends on nothing but its bytes. Neighbouring positions with the
same anchor form a span, and only spans are compared:

* A span whose whole text stands in an earlier document consists of repeats.
* Each string has the half of its other bytes before the anchor or the half of
  them after it. Where no other span has the same half, none is repeated.
* The rest, at the edges of repeated passages, is compared string by string.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crewflow.llm.words import as_bytes, prefix_sums, stretch_hashes
from crewflow.session import ensure_checkpoint_dir

LENGTH = 100
ANCHOR_BYTES = 24
_PIECE = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)
_24, _40, _48 = map(np.uint64, (24, 40, 48))

_LONGS = T.ArrayType(T.LongType())
SPANS = T.StructType([T.StructField("sides", _LONGS), T.StructField("spans", _LONGS)])
REMOVAL = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
                        T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())])


class Spans(NamedTuple):
    """First and last start of each span, its anchor's hash, its sides and the hash of its whole text.

    Strings that start up to ``middle`` have the left half, those after it the right half.
    """

    first: np.ndarray
    middle: np.ndarray
    last: np.ndarray
    anchors: np.ndarray
    sides: np.ndarray
    texts: np.ndarray


def least_of_each_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each window of ``width`` values, from windows that double in width."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def _sides(sums: np.ndarray, first: np.ndarray, last: np.ndarray, anchors: np.ndarray, length: int) -> np.ndarray:
    """Anchor, left half and right half of each span in one number, with 16, 24 and 24 bits of their hashes.

    A half that no string of the span has gives way to the text of the whole
    span. Different halves may share a number, which only costs a comparison.
    """
    half, ends = (length - ANCHOR_BYTES) // 2, anchors + ANCHOR_BYTES
    has = np.stack([first <= anchors - half, last > anchors - half])
    left, right = stretch_hashes(sums, np.where(has, [anchors - half, anchors], first),
                                 np.where(has, [ends, ends + half], last + length))
    return (stretch_hashes(sums, anchors, ends) >> _48 << _48 | left >> _40 << _24 | right >> _40).astype(np.int64)


def text_spans(data: np.ndarray, length: int = LENGTH) -> Spans:
    """The spans of a text. Long texts are taken in pieces, which cuts spans but misses no string."""
    parts = []
    for at in range(0, max(0, len(data) - length + 1), _PIECE):
        piece = data[at:at + _PIECE + length - 1]
        sums = prefix_sums(piece)
        places = np.arange(len(piece) - ANCHOR_BYTES + 1)
        hashes = stretch_hashes(sums, places, places + ANCHOR_BYTES)
        # The place in the low bits makes the leftmost of equal hashes the least.
        least = least_of_each_window((hashes & ~_PLACE) | places.astype(np.uint64), length - ANCHOR_BYTES + 1)
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        last = np.append(first[1:], len(least)) - 1
        anchors = (least[first] & _PLACE).astype(np.int64)
        middle = np.clip(anchors - (length - ANCHOR_BYTES) // 2, first - 1, last)
        parts.append(Spans(first + at, middle + at, last + at, hashes[anchors].astype(np.int64),
                           _sides(sums, first, last, anchors, length),
                           stretch_hashes(sums, first, last + length).astype(np.int64)))
    return Spans(*map(np.concatenate, zip(*parts))) if parts else Spans(*[np.empty(0, np.int64)] * 6)


@F.arrow_udf(T.BinaryType())
def _packed(texts: pa.Array) -> pa.Array:
    """Compressed bytes of each text, which take a third less room than the text when shuffled."""
    return pa.array([zlib.compress(as_bytes(text.as_py()), 1) for text in texts], pa.binary())


def _unpacked(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed.as_py()), np.uint8)


def _long_lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *values])))


@F.arrow_udf(SPANS)
def _distinct_spans(texts: pa.Array) -> pa.Array:
    sides, hashes = [], []
    for text in texts:
        spans = text_spans(np.frombuffer(as_bytes(text.as_py()), np.uint8))
        own, at = np.unique(spans.texts, return_index=True)
        hashes.append(own)
        sides.append(spans.sides[at])
    return pa.StructArray.from_arrays([_long_lists(sides), _long_lists(hashes)], SPANS.names)


def _starts(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All string starts from each first to its last one."""
    counts = last - first + 1
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def string_hashes(data: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Hashes of the strings at ascending starts."""
    parts = [np.empty(0, np.int64)]
    for at in range(0, len(data), _PIECE):
        own = starts[np.searchsorted(starts, at):np.searchsorted(starts, at + _PIECE)] - at
        if len(own):
            parts.append(stretch_hashes(prefix_sums(data[at:at + _PIECE + length - 1]), own, own + length)
                         .astype(np.int64))
    return np.concatenate(parts)


@F.arrow_udf(_LONGS)
def _open_strings(packed: pa.Array, open_left: pa.Array, open_right: pa.Array) -> pa.Array:
    """Hashes of the strings in the halves of spans that have to be compared string by string."""
    results = []
    for text, *wanted in zip(packed, open_left, open_right):
        data = _unpacked(text)
        spans = text_spans(data)
        left, right = (np.isin(spans.texts, part.values.to_numpy()) for part in wanted)
        starts = _starts(np.where(left, spans.first, spans.middle + 1), np.where(right, spans.last, spans.middle))
        results.append(np.unique(string_hashes(data, starts)))
    return _long_lists(results)


def repeat_mask(data: np.ndarray, repeated_spans: np.ndarray, open_spans: np.ndarray, repeated_strings: np.ndarray,
                length: int = LENGTH) -> np.ndarray:
    """Marks the bytes of a document under strings that start earlier in the corpus."""
    spans = text_spans(data, length)
    again = np.ones(len(spans.texts), bool)
    again[np.unique(spans.texts, return_index=True)[1]] = False
    whole = again | np.isin(spans.texts, repeated_spans)
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, spans.first[whole], 1)
    np.add.at(edges, spans.last[whole] + length, -1)
    # A string may also stand further up in this document, in any span with the same anchor.
    anchors, counts = np.unique(spans.anchors, return_counts=True)
    related = np.isin(spans.anchors, anchors[counts > 1]) | np.isin(spans.texts, open_spans)
    starts = _starts(spans.first[related], spans.last[related])
    hashes = string_hashes(data, starts, length)
    later = np.ones(len(starts), bool)
    later[np.unique(hashes, return_index=True)[1]] = False
    starts = starts[later | np.isin(hashes, repeated_strings)]
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:-1]) > 0


@F.arrow_udf(REMOVAL)
def _remove(packed: pa.Array, repeated_spans: pa.Array, open_spans: pa.Array, repeated_strings: pa.Array) -> pa.Array:
    rows = []
    for text, *known in zip(packed, repeated_spans, open_spans, repeated_strings):
        data = _unpacked(text)
        mask = repeat_mask(data, *(np.empty(0, np.int64) if not part.is_valid else part.values.to_numpy()
                                   for part in known))
        runs = int(mask[:1].sum()) + int((mask[1:] & ~mask[:-1]).sum())
        rows.append((len(data), int(mask.sum()), runs, data[~mask].tobytes()))
    return pa.StructArray.from_arrays([pa.array(column, kind) for column, kind in zip(
        zip(*rows) if rows else ([],) * 4, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], REMOVAL.names)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept`` per document.

    ``kept`` has the remaining bytes in order, and ``n_spans`` counts the
    maximal removed runs. Null and empty texts have no bytes. Rows with the
    same id count as one document, so they are not repeats of each other. A
    null id comes after all others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    last = F.lit((1 << 63) - 1)
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), last).alias("id"), F.col(text_col).alias("text"))
    rows = (texts.select("id", _distinct_spans(F.col("text")).alias("found"))
            .select("id", F.explode(F.arrays_zip("found.sides", "found.spans")).alias("one"))
            .select("id", F.col("one.sides").alias("sides"), F.col("one.spans").alias("span")))
    anchor, left, right = (F.shiftrightunsigned("sides", 48), F.shiftrightunsigned("sides", 24),
                           F.col("sides").bitwiseAND((1 << 24) - 1))

    def differs(half: Column) -> Column:
        same = Window.partitionBy("anchor", half)
        return ((F.min("span").over(same) != F.max("span").over(same))
                & (F.min("id").over(same) != F.max("id").over(same)))

    first = F.col("id") == F.col("owner")
    compared = (rows.repartition(anchor).withColumn("anchor", anchor)
                .withColumns({"owner": F.min("id").over(Window.partitionBy("anchor", "span")),
                              "left": differs(left), "right": differs(right)})
                .where(F.col("left") | F.col("right") | ~first)
                .groupBy("id").agg(F.collect_set(F.when(~first, F.col("span"))).alias("repeated"),
                                   F.collect_set(F.when(first & F.col("left"), F.col("span"))).alias("left"),
                                   F.collect_set(F.when(first & F.col("right"), F.col("span"))).alias("right"))
                .checkpoint())
    # Both joins are part of one plan, so the texts are shuffled once for the two of them.
    known = texts.select("id", _packed("text").alias("packed")).join(compared, "id", "left")
    strings = (known.where((F.size("left") > 0) | (F.size("right") > 0))
               .select("id", F.explode(_open_strings(F.col("packed"), F.col("left"), F.col("right"))).alias("string"))
               .withColumn("owner", F.min("id").over(Window.partitionBy("string")))
               .where(F.col("id") > F.col("owner")).groupBy("id").agg(F.collect_set("string").alias("strings")))
    removed = _remove(F.col("packed"), F.col("repeated"), F.concat("left", "right"), F.col("strings"))
    return (known.join(strings, "id", "left")
            .select(F.when(F.col("id") != last, F.col("id")).alias(id_col), removed.alias("result"))
            .select(id_col, "result.*"))
