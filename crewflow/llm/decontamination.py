"""Benchmark passages in training documents, by a positional inverted index.

The index stores, per document, where each term stands that some test item
uses. A test item is cut into windows of consecutive words. To find a window,
the positions of its rarest term are shifted to where the window would begin,
and only starts that the next rarest term confirms are kept, and so on until
all terms agree. Items often share a prompt, so equal windows are searched for
once and keep the list of their items. With some slack allowed, each term may be off by so many
words, which finds passages that were edited lightly.

The index is partitioned by document, so building and searching it needs no
shuffle. The test set is taken in blocks of bounded size, each of which every
document is searched for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crewflow.llm.words import LOWER_ASCII, NOT_ALPHANUMERIC, as_bytes, word_hashes
from crewflow.session import bound_text_batches, ensure_checkpoint_dir

WINDOW = 10
# Words of the test set that are searched for at once. Tasks hold about 100 bytes for each.
BLOCK_WORDS = 500_000
_DOCS_AT_ONCE = 1000
_SHIFT = np.int64(1 << 40)

POSTINGS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("terms", T.ArrayType(T.IntegerType())),
    T.StructField("counts", T.ArrayType(T.IntegerType())),
    T.StructField("positions", T.ArrayType(T.IntegerType()))])
MATCHES = T.ArrayType(T.StructType([
    T.StructField("items", T.ArrayType(T.StringType())), T.StructField("positions", T.ArrayType(T.IntegerType()))]))


def passage_words(text: str | None) -> np.ndarray:
    """Hashes of the words of letters and digits, whatever their ASCII case."""
    return word_hashes(as_bytes(text).translate(LOWER_ASCII), NOT_ALPHANUMERIC)


@dataclass
class Windows:
    """The distinct windows of a block of test items, their terms ordered from the rarest.

    A term's number is its place in the vocabulary, the sorted hashes of all
    words of the test set. ``terms`` and ``offsets`` have a row per window, padded with
    term -1; ``lengths`` counts its words. ``first`` and ``last`` give the
    windows whose rarest term is the given one. ``groups`` has the place in
    ``items`` of the ids of all items with the window.
    """

    items: list[list[str | None]]
    groups: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    first: np.ndarray | None = None
    last: np.ndarray | None = None

    def ordered(self, frequency: np.ndarray) -> Windows:
        """With terms and windows in the order in which a search uses them."""
        rarity = np.where(self.terms >= 0, frequency[self.terms], np.iinfo(np.int64).max)
        rank = np.argsort(rarity, axis=1, kind="stable")
        terms, offsets = (np.take_along_axis(table, rank, axis=1) for table in (self.terms, self.offsets))
        order = np.argsort(terms[:, 0], kind="stable")
        rarest, numbers = terms[order, 0], np.arange(len(frequency))
        return Windows(self.items, self.groups[order], terms[order], offsets[order],
                       self.lengths[order], np.searchsorted(rarest, numbers), np.searchsorted(rarest, numbers, "right"))


def cut_windows(items: list[tuple[str | None, str | None]], vocabulary: np.ndarray, size: int = WINDOW) -> Windows:
    """The distinct windows of ``size`` words of all items; a shorter item is one window, an empty one none."""
    hashes = [passage_words(text) for _, text in items]
    numbers, terms = [np.empty(0, np.int64)], [np.empty((0, size), np.int64)]
    for number, words in enumerate(hashes):
        if not len(words):
            continue
        own = np.searchsorted(vocabulary, words)
        if len(own) < size:
            rows = np.concatenate([own, np.full(size - len(own), -1)])[None, :]
        else:
            rows = np.lib.stride_tricks.sliding_window_view(own, size)
        terms.append(rows)
        numbers.append(np.full(len(rows), number))
    table, window = np.unique(np.concatenate(terms), axis=0, return_inverse=True)
    owners = np.unique(np.column_stack([window.ravel(), np.concatenate(numbers)]), axis=0)
    # Windows with the same items are one group.
    groups: dict[bytes, int] = {}
    ends = np.searchsorted(owners[:, 0], np.arange(len(table) + 1))
    own = np.ascontiguousarray(owners[:, 1])
    group = [groups.setdefault(own[start:end].tobytes(), len(groups)) for start, end in zip(ends[:-1], ends[1:])]
    return Windows([[items[i][0] for i in np.frombuffer(key, own.dtype)] for key in groups], np.array(group, np.int64),
                   table, np.broadcast_to(np.arange(size), table.shape), (table >= 0).sum(axis=1))


def text_postings(text: str | None, vocabulary: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """The values of ``POSTINGS`` for one text: positions grouped by term, both ascending."""
    words = passage_words(text)
    if not len(words) or not len(vocabulary):
        return len(words), *(np.empty(0, np.int32),) * 3
    numbers = np.searchsorted(vocabulary, words)
    positions = np.flatnonzero(vocabulary[np.minimum(numbers, len(vocabulary) - 1)] == words)
    numbers = numbers[positions]
    order = np.argsort(numbers, kind="stable")
    terms, counts = np.unique(numbers, return_counts=True)
    return len(words), terms.astype(np.int32), counts.astype(np.int32), positions[order].astype(np.int32)


def find_windows(postings: list[tuple], windows: Windows, slack: int) -> list[list[tuple[int, np.ndarray]]]:
    """Per document, the groups of items found in it with the positions of the words that match.

    Documents are laid end to end with gaps that no window bridges, so one set
    of array operations searches all of them.
    """
    found: list[list[tuple[int, np.ndarray]]] = [[] for _ in postings]
    width = windows.terms.shape[1]
    gap = 2 * (width + slack)
    bases = gap + np.concatenate([[0], np.cumsum([count + gap for count, *_ in postings])]).astype(np.int64)
    terms = np.concatenate([np.repeat(own, counts) for _, own, counts, _ in postings]).astype(np.int64)
    places = np.concatenate([positions + base for (*_, positions), base in zip(postings, bases)]).astype(np.int64)
    listed = np.sort(terms * _SHIFT + places)
    if not len(terms):
        return found
    choices = windows.last[terms] - windows.first[terms]
    entry = np.repeat(np.arange(len(terms)), choices)
    window = windows.first[terms[entry]] + np.arange(len(entry)) - np.repeat(np.cumsum(choices) - choices, choices)
    start = places[entry] - windows.offsets[window, 0]
    for rank in range(1, width):
        term = windows.terms[window, rank]
        wanted = term * _SHIFT + start + windows.offsets[window, rank]
        nearest = listed[np.minimum(np.searchsorted(listed, wanted - slack), len(listed) - 1)]
        agrees = (term < 0) | ((nearest >= wanted - slack) & (nearest <= wanted + slack))
        window, start = window[agrees], start[agrees]
    if not len(window):
        return found
    lengths = windows.lengths[window]
    hits = np.repeat(start, lengths) + np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    doc = np.repeat(np.searchsorted(bases, start + slack, "right") - 1, lengths)
    rows = np.unique(np.column_stack([doc, np.repeat(windows.groups[window], lengths), hits - bases[doc]]), axis=0)
    edges = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
    for part in np.split(rows, edges):
        inside = part[(part[:, 2] >= 0) & (part[:, 2] < postings[part[0, 0]][0]), 2]
        found[part[0, 0]].append((int(part[0, 1]), inside.astype(np.int32)))
    return found


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *values])))


def index_postings(text: Column, vocabulary: np.ndarray) -> Column:
    """Struct of ``POSTINGS``: the positions of the vocabulary's terms in each text."""
    @F.arrow_udf(POSTINGS)
    def build(texts: pa.Array) -> pa.Array:
        rows = [text_postings(text.as_py(), vocabulary) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([row[0] for row in rows], pa.int64()), *(_lists([row[i] for row in rows]) for i in (1, 2, 3))],
            POSTINGS.names)

    return build(text)


def search_postings(postings: Column, windows: Windows, slack: int = 0) -> Column:
    """Array of ``MATCHES``: the items in each indexed document, and the positions of matching words."""
    @F.arrow_udf(MATCHES)
    def search(values: pa.Array) -> pa.Array:
        columns = [values.field(i) for i in range(4)]
        results = []
        for at in range(0, len(values), _DOCS_AT_ONCE):
            part = [column.slice(at, _DOCS_AT_ONCE) for column in columns]
            lists = [[row.values.to_numpy() for row in column] for column in part[1:]]
            results += find_windows(list(zip(part[0].to_pylist(), *lists)), windows, slack)
        return pa.array([[{"items": windows.items[group], "positions": hits} for group, hits in row] for row in results],
                        pa.list_(pa.struct([("items", pa.list_(pa.string())), ("positions", pa.list_(pa.int32()))])))

    return search(postings)


class TestSet:
    """A test set on the driver's side: its vocabulary, and its items in blocks of bounded size."""

    def __init__(self, items: DataFrame, id_col: str = "item_id", text_col: str = "text", size: int = WINDOW,
                 block_words: int = BLOCK_WORDS):
        self.items = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
        self.size = size
        # A word and its separator take two characters at least.
        words = (self.items.select(F.sum(F.length("text")).alias("all")).first()["all"] or 0) / 2
        self.blocks = int(words // block_words) + 1
        vocabulary = np.empty(0, np.uint64)
        for number in range(self.blocks):
            vocabulary = np.unique(np.concatenate([vocabulary, *(passage_words(text) for _, text in self.block(number))]))
        self.vocabulary = vocabulary

    def block(self, number: int) -> list[tuple[str | None, str | None]]:
        own = F.pmod(F.xxhash64("id", "text"), F.lit(self.blocks)) == number
        return [(row.id, row.text) for row in self.items.where(own).collect()]

    def windows(self, index: DataFrame) -> Iterator[Windows]:
        """Each block's windows, ordered by how many indexed documents have their terms."""
        counted = index.select(F.explode("postings.terms").alias("term")).groupBy("term").count().toArrow()
        frequency = np.zeros(len(self.vocabulary), np.int64)
        frequency[counted["term"].to_numpy()] = counted["count"].to_numpy()
        for number in range(self.blocks):
            yield cut_windows(self.block(number), self.vocabulary, self.size).ordered(frequency)


def find_passages(docs: DataFrame, tests: TestSet, id_col: str = "doc_id", text_col: str = "text",
                  slack: int = 0) -> DataFrame:
    """``id, n_words, matches`` per document: which test items it has passages of, and where.

    Each match names the items that share a passage and the positions, counted
    from 0, of the document's words that its windows cover. An item with
    several passages may be in several matches. An empty table, or a test set
    without words, gives no matches. With ``slack`` 0 the
    windows occur word for word; otherwise each word may be off by so many
    places. Null and empty texts have no words and no matches, and repeated
    rows are searched like different ones. The index is stored in the
    checkpoint folder.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    bound_text_batches(docs.sparkSession)
    found = (docs.select(id_col, index_postings(F.col(text_col), tests.vocabulary).alias("postings"))
             .checkpoint().withColumn("matches", F.array().cast(MATCHES)))
    for number, windows in enumerate(tests.windows(found)):
        found = found.checkpoint() if number else found
        found = found.withColumn("matches", F.concat("matches", search_postings(F.col("postings"), windows, slack)))
    return found.select(id_col, "postings.n_words", "matches")


def without_passages(docs: DataFrame, tests: TestSet, text_col: str = "text", slack: int = 0) -> DataFrame:
    """The documents that share no window with the test set, with all their columns unchanged.

    The stored index serves to learn how common the terms are. Texts are then
    indexed and searched where they are, which needs no join back to them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    bound_text_batches(docs.sparkSession)
    postings = index_postings(F.col(text_col), tests.vocabulary)
    for windows in tests.windows(docs.select(postings.alias("postings")).checkpoint()):
        docs = docs.where(F.size(search_postings(postings, windows, slack)) == 0)
    return docs


def digest(found: DataFrame) -> DataFrame:
    """Counts per document of ``find_passages``: ``n_hit`` words, ``n_items``, a hash of the item ids, ``contaminated``."""
    items = F.array_sort(F.array_distinct(F.flatten("matches.items")))
    hits = F.size(F.array_distinct(F.flatten("matches.positions")))
    return (found.withColumns({"n_hit": hits.cast("long"), "n_items": F.size(items).cast("long"),
                               "items_sha256": F.sha2(F.array_join(items, ",").cast("binary"), 256),
                               "contaminated": hits > 0}).drop("matches"))
