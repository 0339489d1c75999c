"""Exact Jaccard join of documents by their word shingles, in metric regions.

The Jaccard distance is a metric, so documents at distances ``x`` and ``y``
from a pivot are at least ``|x - y|`` apart.

1. Equal shingle sets become one set, and only sets are compared.
2. Two sets that are similar enough share a shingle among the first ones of
   each, whatever order all shingles are put in. With frequent shingles last,
   hardly any others are shared. The lowest set with such a shingle is the
   pivot of all that have it, and the sets around a pivot are its region. Sets
   whose sizes alone keep them apart are put into separate cells of a region,
   with those near a boundary copied across it.
3. Sets first meet as sketches, small bitmaps that bound how much two sets can
   share. A set without a possible partner in a region leaves it before any
   shingles are sent there, so only likely pairs cost a shuffle of their sets.
   The others go on in groups of possible partners. Near copies share several
   first shingles and so meet in several regions, but mostly as the same group.
4. A region is cut into rings by distance from the pivot. Sets in the next
   ring are copied into each ring, since a pair may lie across the boundary.
   Rings are joined in the same way, with pivots of their own, until they are
   small or all connected. Very large regions are dealt out in blocks, so that
   any two of their sets meet in one task.
5. The links found connect sets to components.

A region's task reports one link for each set that it connects, not every
pair, so thousands of near copies of a text make thousands of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crewflow.llm.components import components
from crewflow.llm.words import (LOWER_ASCII, WHITE_SPACE, as_bytes, mixed, prefix_sums, stretch_hashes, window_hashes,
                                word_bounds, word_hashes)
from crewflow.session import bound_text_batches, ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# A shingle is frequent from this many sets on. At most so many are told to every task.
FREQUENT_SETS = 4
FREQUENT_SHINGLES = 2_000_000
# So many shingles are counted at a time, in so many slices, which bounds the memory that sorting them takes.
COUNTED_SHINGLES = 4_000_000
COUNTED_SLICES = 16
# So many texts are cut into words by one set of array operations, unless they have more bytes than this in all.
TEXTS_AT_ONCE = 16
BYTES_AT_ONCE = 1 << 18
# Ids of sets to compare are sent to every executor up to this number, else they are joined by shuffling.
BROADCAST_SETS = 2_000_000
# A region with more shingles than this is dealt out in blocks, and a ring of so few sets is compared directly.
REGION_SHINGLES = 4_000_000
SMALL_RING = 48
# Shingles that at least one in so many sets of a ring has are compared by bitmaps.
COMMON_PART = 8
# Sizes in a cell differ by this factor at most, which has to exceed the one that similar sets can differ by.
CELL_FACTOR = 1.5
# A sketch has at least so many bits for each shingle of its set, and so many in all.
SKETCH_BITS = 2
SMALLEST_SKETCH = 64
# Regions of more sets than this are joined without looking at sketches first.
SKETCHED_SETS = 2000
# From this many sets on, those with a shingle are spread over so many tasks before their pivot is known.
CROWDED_SETS = 20_000
SPREAD = 64


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes; fewer words than a shingle make one shingle, no words none."""
    return _distinct_windows(word_hashes(as_bytes(text).translate(LOWER_ASCII)), size)


def _distinct_windows(words: np.ndarray, size: int) -> np.ndarray:
    return _distinct(window_hashes(words, min(size, len(words)))) if len(words) else words


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The ``shingles`` of each text, several texts at a time, which takes half as long for short ones."""
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        part = [text.as_buffer() or b"" for text in texts[at:at + TEXTS_AT_ONCE]]
        lengths = [len(text) + 1 for text in part]
        if sum(lengths) > BYTES_AT_ONCE:
            yield from (_distinct_windows(word_hashes(bytes(text).translate(LOWER_ASCII)), size) for text in part)
            continue
        data = np.frombuffer(b"\n".join(part).translate(LOWER_ASCII), np.uint8)
        starts, ends = word_bounds(data, WHITE_SPACE)
        words = stretch_hashes(prefix_sums(data), starts, ends)
        windows = window_hashes(words, size)
        edges = np.searchsorted(starts, np.cumsum([0, *lengths])).tolist()
        for first, last in zip(edges[:-1], edges[1:]):
            # Windows that reach into the next text are left out.
            yield (_distinct(windows[first:last - size + 1]) if last - first >= size
                   else _distinct_windows(words[first:last], size))


def set_key(values: np.ndarray) -> int:
    """A signed 64-bit name of a shingle set."""
    return int((mixed(values).sum() + np.uint64(len(values))).astype(np.int64)) if len(values) else 0


def sketch(values: np.ndarray) -> bytes:
    """A bitmap with the bit of each shingle set; its length is a power of two."""
    bits = SMALLEST_SKETCH
    while bits < SKETCH_BITS * len(values):
        bits *= 2
    marks = np.zeros(bits, bool)
    marks[(values & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(marks).tobytes()


def _shared(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several of the sorted sets have, and how many do. Each slice of hashes is counted on its own."""
    found = []
    borders = np.array([number * (1 << 64) // COUNTED_SLICES for number in range(1, COUNTED_SLICES)], np.uint64)
    edges = [[0, *np.searchsorted(values, borders).tolist(), len(values)] for values in sets]
    for number in range(COUNTED_SLICES):
        ordered = np.concatenate([values[own[number]:own[number + 1]] for values, own in zip(sets, edges)])
        ordered.sort()
        # Only values that occur again are counted.
        again = np.flatnonzero(ordered[1:] == ordered[:-1])
        values, counts = np.unique(ordered[again], return_counts=True)
        found.append((values.astype(np.int64), counts + 1))
    return np.concatenate([values for values, _ in found]), np.concatenate([counts for _, counts in found])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set, with a sketch of each new one, and the shingles that several sets have.

    Shingles are counted each time that ``COUNTED_SHINGLES`` have come together,
    however few texts a batch has.
    """
    names = ["id", "set", "n_shingles", "sketch", "shingle"]

    def counted(own: list[np.ndarray]) -> pa.RecordBatch:
        every, counts = _shared(own)
        none = pa.nulls(len(every), pa.int64())
        return pa.RecordBatch.from_arrays([none, none, pa.array(counts, pa.int64()),
                                           pa.nulls(len(every), pa.binary()), pa.array(every)], names)

    seen, own, waiting = set(), [np.empty(0, np.uint64)], 0
    for batch in batches:
        keys, sizes, sketches = [], [], []
        for values in shingle_sets(batch.column(1)):
            keys.append(set_key(values))
            sizes.append(len(values))
            sketches.append(None if keys[-1] in seen else sketch(values))
            if keys[-1] not in seen:
                seen.add(keys[-1])
                own.append(values)
                waiting += len(values)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()),
                                          pa.array(sketches, pa.binary()), pa.nulls(len(keys), pa.int64())], names)
        if waiting >= COUNTED_SHINGLES:
            yield counted(own)
            seen, own, waiting = set(), [np.empty(0, np.uint64)], 0
    yield counted(own)


def _frequent(counted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and how many sets were found to have each.

    There are as many as ``FREQUENT_SHINGLES`` allows. Any choice gives right
    results; this one keeps regions small.
    """
    totals = counted.groupBy("shingle").agg(F.sum("n_shingles").alias("sets")).where(F.col("sets") >= FREQUENT_SETS)
    totals = totals.checkpoint()
    least, told = math.inf, 0
    for row in sorted(totals.groupBy("sets").count().collect(), key=lambda row: -row.sets):
        told += row["count"]
        if told > FREQUENT_SHINGLES:
            break
        least = row.sets
    if least == math.inf:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    told = totals.where(F.col("sets") >= int(least)).toArrow()
    values = told["shingle"].to_numpy().astype(np.uint64)
    order = np.argsort(values)
    return values[order], told["sets"].to_numpy()[order]


def _first_shingles(frequent: np.ndarray, counts: np.ndarray, percent: int):
    crowded = frequent[counts >= CROWDED_SETS]

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``shingle, set, part`` for the first shingles of each set, which a similar set must share one of."""
        seen: set[int] = set()
        for batch in batches:
            chosen, keys, lengths = [np.empty(0, np.uint64)], [], []
            for values in shingle_sets(batch.column(0)):
                key = set_key(values)
                if not len(values) or key in seen:
                    continue
                seen.add(key)
                if len(frequent):
                    late = frequent[np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)] == values
                    values = np.concatenate([values[~late], values[late]])
                # A similar set has at least the given share of these shingles, so it misses at most the rest.
                part = values[:len(values) - -(-percent * len(values) // 100) + 1]
                chosen.append(part)
                keys.append(key)
                lengths.append(len(part))
            values = np.concatenate(chosen)
            sets = np.repeat(np.array(keys, np.int64), np.array(lengths, np.int64))
            part = np.where(np.isin(values, crowded), sets % SPREAD + 1, 0) if len(crowded) else np.zeros(len(sets))
            yield pa.RecordBatch.from_arrays([pa.array(values.astype(np.int64)), pa.array(sets),
                                              pa.array(part.astype(np.int8))], ["shingle", "set", "part"])

    return first


def _packed(values: np.ndarray) -> bytes:
    """The upper 48 bits of each shingle hash, which still tell two sets' shingles apart."""
    return (values >> np.uint64(32)).astype(np.uint32).tobytes() + (values >> np.uint64(16)).astype(np.uint16).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    count = len(data) // 6
    high = np.frombuffer(data, np.uint32, count).astype(np.uint64)
    return (high << np.uint64(16)) | np.frombuffer(data, np.uint16, count, 4 * count).astype(np.uint64)


# --- joining a region -----------------------------------------------------------

class Region:
    """Sets that may be similar, and which of them are connected so far."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(values) for values in sets])
        self.group = np.arange(len(sets))

    def connect(self, one: int, others: np.ndarray) -> None:
        groups = np.unique(np.append(self.group[others], self.group[one]))
        self.group[np.isin(self.group, groups)] = groups[0]

    def similar(self, one: int, others: np.ndarray, shared: np.ndarray) -> np.ndarray:
        return 100 * shared >= self.percent * (self.sizes[one] + self.sizes[others] - shared)

    def join(self) -> None:
        """Connect all sets that similar pairs link."""
        width = 1 - self.percent / 100
        waiting = [np.arange(len(self.sets))]
        while waiting:
            ring = waiting.pop()
            if len(np.unique(self.group[ring])) < 2:
                continue
            if len(ring) <= SMALL_RING:
                self.compare(ring)
                continue
            pivot, rest = ring[0], ring[1:]
            listed = np.concatenate([self.sets[i] for i in rest])
            place = np.minimum(np.searchsorted(self.sets[pivot], listed), self.sizes[pivot] - 1)
            ends = np.cumsum(self.sizes[rest])
            hits = np.concatenate([[0], np.cumsum(self.sets[pivot][place] == listed)])
            shared = hits[ends] - hits[ends - self.sizes[rest]]
            self.connect(pivot, rest[self.similar(pivot, rest, shared)])
            distance = 1 - shared / (self.sizes[pivot] + self.sizes[rest] - shared)
            inner = np.floor((distance - 1e-9) / width).clip(0)
            outer = np.floor((distance + 1e-9) / width).clip(0)
            for number in np.unique(inner):
                # The next ring's sets too; rounding puts a set on a boundary into both.
                part = rest[(outer >= number) & (inner <= number + 1)]
                # Pivots that tell few sets apart, as those among near copies, would take as many steps as sets.
                if 2 * len(part) > len(rest):
                    self.compare(part)
                else:
                    waiting.append(part)

    def compare(self, ring: np.ndarray) -> None:
        """Compare all pairs that are not connected yet, by counting the shingles they share.

        Shingles that many of the sets have are counted by bitmaps, and the
        others by lists of the sets that have them.
        """
        groups, counts = np.unique(self.group[ring], return_counts=True)
        if len(groups) < 2:
            return
        main = ring[np.argmax(self.group[ring] == groups[counts.argmax()])]
        values = np.concatenate([self.sets[i] for i in ring])
        owners = np.repeat(np.arange(len(ring)), self.sizes[ring])
        order = np.argsort(values, kind="stable")
        values, owners = values[order], owners[order]
        starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        having = np.diff(np.append(starts, len(values)))
        common = (having > 1) & (having * COMMON_PART >= len(ring))
        column = np.repeat(np.where(common, np.cumsum(common) - 1, -1), having)
        marks = np.zeros((len(ring), -(-max(1, int(common.sum())) // 64) * 64), bool)
        marks[owners[column >= 0], column[column >= 0]] = True
        maps = np.packbits(marks, axis=1).view(np.uint64)
        del marks
        values, owners = values[column < 0], owners[column < 0]
        for place in np.flatnonzero(self.group[ring] != self.group[main]):
            one = ring[place]
            # Sets outside the main group are compared with all others, so those that joined it need not be.
            if self.group[one] == self.group[main]:
                continue
            first, last = (np.searchsorted(values, self.sets[one], side) for side in ("left", "right"))
            spans = last - first
            at = np.repeat(first - np.concatenate([[0], np.cumsum(spans)[:-1]]), spans) + np.arange(spans.sum())
            shared = (np.bincount(owners[at], minlength=len(ring))
                      + np.bitwise_count(maps & maps[place]).sum(axis=1, dtype=np.int64))
            self.connect(one, ring[self.similar(one, ring, shared)])


def possible_partners(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """Numbers from 1 on for groups of sets that may be similar, as far as their sketches tell, and 0 for other sets.

    Possible pairs link the sets of a group, so each of them is within one. A bit that only one of two sketches has stands for a shingle, or several,
    that only that set has. So no similar pair is missed.
    """
    group = np.arange(len(sizes))
    lengths = np.array([len(data) for data in sketches])
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        maps = np.frombuffer(b"".join(sketches[i] for i in own), np.uint64).reshape(len(own), -1)
        # Similar sets have sketches of one length, or one is twice as long; it is folded to the other's.
        longer = np.flatnonzero(lengths == 2 * length)
        if len(longer):
            halves = np.frombuffer(b"".join(sketches[i] for i in longer), np.uint64).reshape(len(longer), 2, -1)
            maps = np.concatenate([maps, halves[:, 0] | halves[:, 1]])
        members = np.concatenate([own, longer])
        for one in range(len(own)):
            others = np.arange(one + 1, len(members))
            others = others[group[members[others]] != group[own[one]]]
            alone = np.bitwise_count(maps[one] & ~maps[others]).sum(axis=1, dtype=np.int64)
            their = np.bitwise_count(maps[others] & ~maps[one]).sum(axis=1, dtype=np.int64)
            size, their_sizes = sizes[own[one]], sizes[members[others]]
            shared = np.minimum(size - alone, their_sizes - their)
            likely = members[others[100 * shared >= percent * (size + their_sizes - shared)]]
            if len(likely):
                group[np.isin(group, group[likely])] = group[own[one]]
    _, group, counts = np.unique(group, return_inverse=True, return_counts=True)
    return np.where(counts[group] > 1, group + 1, 0)


def _with_partners(percent: int):
    def kept(region: int, rows: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, int]]:
        if len(rows) > SKETCHED_SETS:
            return ((key, region) for key, _, _ in rows)
        groups = possible_partners(np.array([size for _, size, _ in rows]), [data for *_, data in rows], percent)
        keys = np.array([key for key, _, _ in rows])
        members = [keys[groups == number] for number in np.unique(groups[groups > 0])]
        return ((key, set_key(own.astype(np.uint64))) for own in members for key in own.tolist())

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``set, region`` of sets with a possible partner; the rows of a region follow one another.

        Each group of possible partners becomes a region named by its sets, so one found in several is the same.
        """
        schema = pa.schema([("set", pa.int64()), ("region", pa.int64())])
        current, rows = None, []
        for batch in batches:
            found: list[tuple[int, int]] = []
            for region, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if region != current:
                    found += kept(current, rows) if rows else ()
                    current, rows = region, []
                rows.append(row)
            yield pa.RecordBatch.from_pylist([{"set": a, "region": b} for a, b in found], schema)
        if rows:
            yield pa.RecordBatch.from_pylist([{"set": a, "region": b} for a, b in kept(current, rows)], schema)

    return keep


def _join_regions(percent: int):
    def links(rows: list[tuple[int, bytes]]) -> Iterator[tuple[int, int]]:
        rows = sorted(dict(rows).items())
        region = Region([_unpacked(values) for _, values in rows], percent)
        region.join()
        lowest: dict[int, int] = {}
        for (node, _), group in zip(rows, region.group.tolist()):
            if lowest.setdefault(group, node) != node:
                yield node, lowest[group]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links within each region; the rows of a region follow one another."""
        current, rows, found = None, [], []
        for batch in batches:
            for region, node, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if region != current:
                    found += links(rows)
                    current, rows = region, []
                rows.append((node, values.as_py()))
            yield pa.RecordBatch.from_pylist([{"node": a, "other": b} for a, b in found],
                                             pa.schema([("node", pa.int64()), ("other", pa.int64())]))
            found = []
        yield pa.RecordBatch.from_pylist([{"node": a, "other": b} for a, b in links(rows)],
                                         pa.schema([("node", pa.int64()), ("other", pa.int64())]))

    return join


@F.arrow_udf(T.BinaryType())
def _shingle_bytes(texts: pa.Array, sets: pa.Array) -> pa.Array:
    """The shingles of each text, or null if it does not have the given set."""
    found = zip(shingle_sets(texts), sets.to_pylist())
    return pa.array([_packed(values) if set_key(values) == wanted else None for values, wanted in found], pa.binary())


def _regions(first: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """``set, region``: which sets have to meet, from rows of ``shingle, set, part``.

    A cell of more than ``REGION_SHINGLES`` is cut into blocks. Every pair of
    blocks is then a region of its own, and a set goes to all that have its block.
    """
    together = Window.partitionBy("shingle", "part")
    shared = (first.withColumns({"pivot": F.min("set").over(together), "last": F.max("set").over(together)})
              .where((F.col("pivot") != F.col("last")) | (F.col("part") > 0))
              .select("shingle", "part", "pivot", "set").checkpoint())
    crowded = shared.where(F.col("part") > 0)
    pivots = crowded.groupBy("shingle").agg(F.min("pivot").alias("pivot"))
    members = (shared.where(F.col("part") == 0).select("pivot", "set")
               .unionByName(crowded.drop("pivot").join(pivots, "shingle").select("pivot", "set")).distinct())
    size_class = lambda size: F.floor(F.log(size) / math.log(CELL_FACTOR)).cast("int")
    smallest = F.greatest(F.col("n_shingles") * (percent / 100 - 1e-9), F.lit(0.5))
    cells = (members.join(sizes.select("set", "n_shingles"), "set")
             .withColumn("home", size_class(F.col("n_shingles")))
             .withColumn("cell", F.explode(F.array_distinct(F.array("home", size_class(smallest))))).checkpoint())
    blocks = (cells.groupBy("pivot", "cell")
              .agg(F.count(F.lit(1)).alias("sets"), F.bool_or(F.col("home") == F.col("cell")).alias("owned"),
                   F.ceil(F.sum("n_shingles") / REGION_SHINGLES).cast("int").alias("blocks"))
              .where("owned AND sets > 1").drop("owned", "sets"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    return (cells.join(blocks, ["pivot", "cell"])
            .select("set", "pivot", "cell", own.alias("own"),
                    F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
            .select("set", F.xxhash64("pivot", "cell", F.least("own", "with"), F.greatest("own", "with"))
                    .alias("region")))


def _likely(regions: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``set, region`` whose set may be similar to another one there."""
    return (regions.join(sets.select("set", "n_shingles", "sketch"), "set")
            .select("region", "set", "n_shingles", "sketch")
            .repartition("region").sortWithinPartitions("region")
            .mapInArrow(_with_partners(percent), "set long, region long"))


def similar_sets(texts: DataFrame, sets: DataFrame, regions: DataFrame, percent: int) -> DataFrame:
    """``node, other``: links that connect all similar sets, from the texts of one document for each set."""
    members = (_likely(regions, sets, percent).groupBy("set").agg(F.collect_set("region").alias("regions"))
               .join(sets.select("set", F.col("id").alias("_id")), "set").checkpoint())
    members = F.broadcast(members) if members.count() <= BROADCAST_SETS else members
    return (texts.join(members, F.col("id") == F.col("_id"))
            .select("regions", "set", _shingle_bytes(F.col("text"), F.col("set")).alias("values"))
            .where(F.col("values").isNotNull())
            .select(F.explode("regions").alias("region"), "set", "values")
            .repartition("region").sortWithinPartitions("region")
            .mapInArrow(_join_regions(percent), "node long, other long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``id, n_shingles, component_id`` per document.

    ``component_id`` is the smallest id that a document reaches over links,
    itself included; a link joins documents whose shingle sets have at least
    ``percent`` percent of their union in common. A text of fewer than
    ``SHINGLE_WORDS`` words is one shingle. Null, empty and blank texts have
    none and are linked with nothing. Repeated rows get one result each, other
    columns are ignored, and an empty table gives an empty one. Ids are
    integers; a row without one has no component unless others share its set.
    """
    return _grouped(docs, id_col, text_col, percent).select(F.col("id").alias(id_col), "n_shingles", "component_id")


def _grouped(docs: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """``id, set, n_shingles, component_id, kept_set`` per row; the last is the set that stands for the component."""
    ensure_checkpoint_dir(docs.sparkSession)
    bound_text_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = texts.mapInArrow(_describe, "id long, set long, n_shingles long, sketch binary, shingle long").checkpoint()
    rows = described.where(F.col("shingle").isNull()).drop("shingle", "sketch")
    frequent, counts = _frequent(described.where(F.col("shingle").isNotNull()))
    sets = (described.where(F.col("shingle").isNull() & (F.col("n_shingles") > 0)).groupBy("set")
            .agg(F.min("id").alias("id"), F.max("n_shingles").alias("n_shingles"), F.max("sketch").alias("sketch"))
            .checkpoint())
    first = texts.select("text").mapInArrow(_first_shingles(frequent, counts, percent), "shingle long, set long, part byte")
    links = similar_sets(texts, sets, _regions(first, sets, percent), percent)
    labelled = (sets.join(components(links), sets["set"] == F.col("node"), "left")
                .select("set", "id", F.coalesce("component", "set").alias("component")))
    lowest = labelled.groupBy("component").agg(F.min("id").alias("component_id"),
                                               F.min_by("set", F.struct("id", "set")).alias("kept_set"))
    named = labelled.join(lowest, "component").select("set", "component_id", "kept_set")
    return (rows.join(named, "set", "left")
            .select("id", "set", "n_shingles", "kept_set",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


@F.arrow_udf(T.LongType())
def _set_keys(texts: pa.Array) -> pa.Array:
    return pa.array([set_key(values) for values in shingle_sets(texts)], pa.int64())


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The documents that are the first of their group by id, with all their columns unchanged.

    Documents without words are in no group, so they all stay. Rows that share
    an id are told apart by their shingles, and one of those that repeat both
    stays. Only such rows are read again and shuffled with their texts.
    """
    rows = _grouped(docs.select(id_col, text_col), id_col, text_col, percent).where(F.col("id").isNotNull())
    stays = (F.col("n_shingles") == 0) | (F.col("id") == F.col("component_id")) & (F.col("set") == F.col("kept_set"))
    # Ids with a row to remove or a repeated one, and the set of theirs that stays, if any.
    ids = (rows.groupBy(F.col("id").alias("_id"))
           .agg(F.bool_or(stays).alias("_some"), F.bool_and(stays).alias("_all"), F.count(F.lit(1)).alias("_rows"),
                F.max("n_shingles").alias("_most"),
                F.max(F.when(stays & (F.col("n_shingles") > 0), F.col("set"))).alias("_kept"))
           .where(~F.col("_all") | (F.col("_rows") > 1) & (F.col("_most") > 0))
           .select("_id", "_some", "_kept").checkpoint())
    few = F.broadcast if ids.count() <= BROADCAST_SETS else lambda table: table
    changed = ids.select("_id")
    alone = docs.join(few(changed), docs[id_col] == changed["_id"], "left_anti")
    shared = ids.where("_some")
    if shared.isEmpty():
        return alone
    # Whole rows in one column, as the documents may have columns of the names used here.
    again = (docs.select(F.col(id_col).alias("_id"), _set_keys(F.col(text_col)).alias("_set"), F.struct("*").alias("_row"))
             .join(few(shared), "_id"))
    wordless = again.where(F.col("_set") == 0)
    first = again.where((F.col("_set") != 0) & (F.col("_set") == F.col("_kept"))).dropDuplicates(["_id"])
    return alone.unionByName(wordless.unionByName(first).select("_row.*"))
