"""Ranked search for the best documents by bit-sliced Bloom signatures.

The index keeps a small signature of each document instead of postings. A
document sets a few bits for each of its terms, picked by hashes, and again
for each doubling of the term's count. Documents of similar size form a block,
whose signatures are stored by bit position: one row holds the same bit of all
its documents. Joining a term's rows with AND gives a bitmap of the documents
that may hold it. It can be wrong only by naming too many.

Such bitmaps, weighted by what a term can add to a score at most and summed,
bound every document's score from above. The best bounds are scored exactly
first. Their scores are a mark that any other document of the result must
reach, so only documents whose bound reaches it are scored too. Nothing else
is left out, and the result is exact. Hardly more documents reach the mark than
the result has, so the best bounds that each task keeps mostly name all of them.
Only queries for which a task may have dropped one are searched for again.

Terms are runs of letters and digits, whatever their ASCII case, compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewflow.llm.words import LOWER_ASCII, NOT_ALPHANUMERIC, as_bytes, mixed, word_hashes

BEST = 10
# Documents that a task keeps for each query until it is known which scores are enough.
KEPT = 2 * BEST
# Bits that a term sets, and signature bits for each term of a block's largest document.
ROWS_PER_TERM, BITS_PER_TERM = 4, 10
_DOCS_PER_BLOCK = 2048
# Terms whose bits are looked up at once, for as many queries as have them.
TERMS_AT_ONCE = 1024
# Words of the query set that are searched for at once; tasks hold about 100 bytes for each.
BLOCK_WORDS = 200_000
# Documents to score that are sent to every task, at about 100 bytes each. More are joined by a shuffle.
BROADCAST_DOCS = 100_000

INDEX = "ids array<long>, sizes array<long>, width int, slices binary, terms binary, holders binary"


def term_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's different terms, ascending, and how often each occurs."""
    return np.unique(word_hashes(as_bytes(text).translate(LOWER_ASCII), NOT_ALPHANUMERIC), return_counts=True)


def _levels(counts: np.ndarray) -> np.ndarray:
    """1 for a count of 1, 2 up to 3, 3 up to 7, and so on."""
    return np.frexp(counts.astype(np.float64))[1]


def signature_rows(terms: np.ndarray, level: np.ndarray | int, width: int) -> np.ndarray:
    """The bit positions, a column of ``ROWS_PER_TERM`` for each term, that say it reaches a level."""
    salts = np.arange(ROWS_PER_TERM, dtype=np.uint64)[:, None] + np.uint64(ROWS_PER_TERM) * np.asarray(level, np.uint64)
    return (mixed(terms + mixed(salts + np.uint64(1))) % np.uint64(width)).astype(np.int64)


def _block(ids: list, counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple:
    """The row of ``INDEX`` for documents of similar size."""
    levels = [_levels(counts) for _, counts in counted]
    width = BITS_PER_TERM * max(1, max(int(own.sum()) for own in levels))
    bits = np.zeros((width, -(-len(ids) // 8) * 8), bool)
    for column, ((terms, _), own) in enumerate(zip(counted, levels)):
        for level in range(1, int(own.max(initial=0)) + 1):
            bits[signature_rows(terms[own >= level], level, width), column] = True
    terms, holders = np.unique(np.concatenate([terms for terms, _ in counted]), return_counts=True)
    return (ids, [int(counts.sum()) for _, counts in counted], width, np.packbits(bits, axis=1).tobytes(),
            terms.tobytes(), holders.tobytes())


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Signature blocks of all documents, with each block's terms and how many of its documents hold them.

    Null and empty texts have no terms. The index takes about half the size of the texts.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _DOCS_PER_BLOCK):
                part = batch.slice(at, _DOCS_PER_BLOCK)
                classes: dict[int, list] = {}
                for doc, text in zip(part.column(0).to_pylist(), part.column(1)):
                    counted = term_counts(text.as_py())
                    classes.setdefault(int(_levels(counted[1]).sum()).bit_length(), []).append((doc, counted))
                for members in classes.values():
                    row = _block(*map(list, zip(*members)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([value], kind) for value, kind in zip(row, _INDEX_TYPES)], _INDEX_NAMES)

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(build, INDEX)


_INDEX_NAMES = [field.split()[0] for field in INDEX.split(", ")]
_INDEX_TYPES = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.binary(), pa.binary()]


@dataclass
class Queries:
    """A block of queries: the different terms of all, and each query's places in them with weights.

    ``documents`` and ``length`` describe the collection: documents with a term, and all their terms.
    """

    ids: list
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]
    documents: int
    length: int
    weights: np.ndarray | None = None

    def weighted(self, holders: np.ndarray) -> Queries:
        """With the weight of each term, from the number of documents that hold it."""
        weights = [math.floor(1000 * math.log((2 * self.documents + 2) / (2 * int(df) + 1))) for df in holders]
        return Queries(self.ids, self.vocabulary, self.terms, self.repeats, self.documents, self.length,
                       np.array(weights, np.int64))

    def share(self, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What a term adds to the score for each unit of its weight, by its count and the document's size."""
        damping = 25 + 75 * sizes * self.documents // max(self.length, 1)
        return 1_000_000_000 * counts // np.maximum(1000 * counts + 8 * damping, 1)


def term_levels(terms: np.ndarray, width: int, slices: np.ndarray, documents: int) -> np.ndarray:
    """The highest level that each term may reach in each document of a block, 0 where it does not occur."""
    levels = np.zeros((len(terms), documents), np.uint8)
    left, held, level = np.arange(len(terms)), np.uint8(255), 0
    while len(left):
        level += 1
        held = held & np.bitwise_and.reduce(slices[signature_rows(terms[left], level, width)], axis=0)
        found = held.any(axis=1)
        left, held = left[found], held[found]
        levels[left] += np.unpackbits(held, axis=1, count=documents)
    return levels


def score_bounds(queries: Queries, asked: list[int], sizes: np.ndarray, width: int,
                 slices: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each query asked, a number for each document of a block that its score doesn't exceed."""
    slices, documents = slices.reshape(width, -1), np.arange(len(sizes))
    ends = np.cumsum([len(queries.terms[query]) for query in asked])
    for group in np.split(np.array(asked), np.flatnonzero(np.diff(ends // TERMS_AT_ONCE)) + 1):
        terms = np.unique(np.concatenate([queries.terms[query] for query in group]))
        levels = term_levels(queries.vocabulary[terms], width, slices, len(sizes))
        held = levels.any(axis=1)
        shares = np.array([queries.share(np.int64((1 << level) - 1), sizes)
                           for level in range(int(levels.max(initial=0)) + 1)])
        for query in group.tolist():
            places = np.searchsorted(terms, queries.terms[query])
            weights = (queries.weights[queries.terms[query]] * queries.repeats[query])[held[places]]
            places, bounds = places[held[places]], np.zeros(len(sizes), np.int64)
            for at in range(0, len(places), TERMS_AT_ONCE):
                part = slice(at, at + TERMS_AT_ONCE)
                bounds += weights[part] @ shares[levels[places[part]], documents]
            yield query, bounds


def _candidates(index: DataFrame, queries: Queries, asked: list[int],
                marks: list[tuple[int, int]] | None = None) -> DataFrame:
    """``query, doc, bound, place``: each task's best bounds per query or, given ``marks``, all that reach them.

    A mark is the score and id of the last document so far. At an equal bound only smaller ids can pass it.
    Rows of a task and query are numbered by ``place``, and the best bounds are in order.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries.ids)
        for batch in batches:
            for ids, sizes, width, slices in zip(*batch.columns):
                named = ids.values.is_valid().to_numpy(zero_copy_only=False)
                ids = ids.values.fill_null(0).to_numpy()
                table = np.frombuffer(slices.as_buffer(), np.uint8)
                found = []
                for query, bounds in score_bounds(queries, asked, sizes.values.to_numpy(), width.as_py(), table):
                    if marks is None:
                        kept = np.flatnonzero(named & (bounds > 0))
                        docs, tops = (np.concatenate(pair) for pair in zip(best[query], (ids[kept], bounds[kept])))
                        order = np.lexsort((docs, -tops))[:KEPT]
                        best[query] = docs[order], tops[order]
                    else:
                        score, last = marks[query]
                        kept = np.flatnonzero(named & ((bounds > score) | (bounds == score) & (ids <= last)))
                        found.append((query, ids[kept], bounds[kept]))
                if found:
                    yield _candidate_rows(found)
        if marks is None:
            yield _candidate_rows([(query, *rows) for query, rows in enumerate(best)])

    return (index.select("ids", "sizes", "width", "slices")
            .mapInArrow(search, "query int, doc long, bound long, place int"))


def _candidate_rows(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    queries = np.repeat(np.array([query for query, *_ in found], np.int32), [len(docs) for _, docs, _ in found])
    columns = [queries] + [np.concatenate([np.empty(0, np.int64), *rows]) for rows in list(zip(*found))[1:]]
    columns.append(np.concatenate([np.arange(1, len(docs) + 1, dtype=np.int32) for _, docs, _ in found]))
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["query", "doc", "bound", "place"])


def _reaching(index: DataFrame, queries: Queries, best: DataFrame, marks: list[tuple[int, int]]) -> DataFrame:
    """``query, doc``: all documents whose bound reaches the mark, from each task's ``best`` bounds.

    A task that kept ``KEPT`` documents may have dropped others, but none that reach the mark if the last one
    kept doesn't. Queries for which it does are searched for again.
    """
    table = best.sparkSession.createDataFrame([(query, *mark) for query, mark in enumerate(marks)],
                                              "query int, score long, last long")
    reached = best.join(F.broadcast(table), "query").where(
        (F.col("bound") > F.col("score")) | (F.col("bound") == F.col("score")) & (F.col("doc") <= F.col("last")))
    again = [row.query for row in reached.where(F.col("place") == KEPT).select("query").distinct().collect()]
    found = reached.select("query", "doc")
    return found.unionByName(_candidates(index, queries, again, marks).select("query", "doc")) if again else found


def _exact_scores(docs: DataFrame, candidates: DataFrame, queries: Queries) -> DataFrame:
    """``query, doc, score`` of the candidates, from the documents' texts."""
    wanted = candidates.groupBy("doc").agg(F.collect_set("query").alias("queries")).checkpoint()
    if wanted.count() <= BROADCAST_DOCS:
        wanted = F.broadcast(wanted)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(queries.vocabulary), np.int64)
        for batch in batches:
            rows = []
            for doc, text, asked in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                terms, times = term_counts(text.as_py())
                places = np.minimum(np.searchsorted(queries.vocabulary, terms), len(counts) - 1)
                hit = queries.vocabulary[places] == terms
                counts[places[hit]] = times[hit]
                for query in asked:
                    own = queries.terms[query]
                    shares = queries.share(counts[own], np.int64(times.sum()))
                    rows.append((query, doc, int((queries.weights[own] * queries.repeats[query] * shares).sum())))
                counts[places[hit]] = 0
            columns = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())],
                ["query", "doc", "score"])

    return (docs.join(wanted, "doc").select("doc", "text", "queries")
            .mapInArrow(score, "query int, doc long, score long").where(F.col("score") > 0))


def _ranked(scores: DataFrame, best: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _query_blocks(queries: DataFrame, documents: int, length: int) -> Iterator[Queries]:
    """The query set in blocks of bounded size, each read on its own."""
    words = (queries.select(F.sum(F.length("text"))).first()[0] or 0) / 2
    blocks = int(words // BLOCK_WORDS) + 1
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        counted = [term_counts(row.text) for row in rows]
        vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *(terms for terms, _ in counted)]))
        if len(vocabulary):
            yield Queries([row.id for row in rows], vocabulary, [np.searchsorted(vocabulary, terms) for terms, _ in counted],
                          [counts for _, counts in counted], documents, length)


def _holders(index: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How many documents hold each term, summed within tasks first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for terms, holders in zip(*batch.columns):
                terms = np.frombuffer(terms.as_buffer(), np.uint64)
                places = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
                hit = vocabulary[places] == terms
                total[places[hit]] += np.frombuffer(holders.as_buffer(), np.int64)[hit]
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    counted = (index.select("terms", "holders").mapInArrow(count, "term long, n long")
               .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(len(vocabulary), np.int64)
    total[counted["term"].to_numpy()] = counted["n"].to_numpy()
    return total


def best_documents(docs: DataFrame, index: DataFrame, queries: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", query_col: str = "item_id", query_text_col: str = "text",
                   best: int = BEST) -> DataFrame:
    """``query_col, rank, id_col, score``: the ``best`` documents for each query, highest score first.

    ``index`` holds the blocks of ``build_index`` for the same documents. Equal
    scores are ranked by ascending id. Documents without a common term are left
    out, so a query may have fewer rows, and one without terms has none. Rows
    of the query table that are equal are asked once. Documents without an id
    count in the statistics but cannot be named in a result; rows that repeat
    an id are scored each for itself.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_col).alias("id"), F.col(query_text_col).alias("text")).distinct()
    id_type = queries.schema[query_col].dataType.simpleString()
    size = F.explode("sizes").alias("size")
    documents, length = index.select(size).where("size > 0").agg(F.count(F.lit(1)), F.sum("size")).first()
    result = spark.createDataFrame([], f"`{query_col}` {id_type}, rank int, `{id_col}` long, score long")
    for block in _query_blocks(asked, documents, length or 0):
        block = block.weighted(_holders(index, block.vocabulary))
        bounds = _candidates(index, block, list(range(len(block.ids)))).checkpoint()
        first = _ranked(bounds.withColumnRenamed("bound", "score"), best).select("query", "doc")
        marks = [(0, -1)] * len(block.ids)
        for row in _ranked(_exact_scores(texts, first, block), best).where(F.col("rank") == best).collect():
            marks[row.query] = (row.score, row.doc)
        scores = _exact_scores(texts, _reaching(index, block, bounds, marks), block)
        names = spark.createDataFrame(list(enumerate(block.ids)), f"query int, `{query_col}` {id_type}")
        found = _ranked(scores, best).join(F.broadcast(names), "query")
        result = result.unionByName(found.select(query_col, "rank", F.col("doc").alias(id_col), "score"))
    return result
