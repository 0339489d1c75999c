"""Rule statistics of documents, and isolation forests that find the anomalous ones.

The statistics are counts over the whole text: words, characters in words,
symbols, repeated lines and repeated passages. For each rate made from them, a
forest of random splits measures how few splits separate a document from all
others. How short the paths must be for a rejection is calibrated on labelled
rows, for each rate by itself: an unusual share of symbols may mean junk where
an unusual share of repeated lines does not.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crewflow.llm.words import as_bytes, covered, repeated, window_hashes, word_hashes
from crewflow.session import bound_text_batches, ensure_checkpoint_dir

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
PASSAGE_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# The forest: trees of random splits, each over its own random rows.
TREES = 50
ROWS_PER_TREE = 256
SEED = 17
# Calibration of a rate: the largest share of labelled good documents that it may reject, and
# by how much the rejected share of the bad ones must exceed it for the rate to count at all.
MAX_GOOD_LOSS = 0.005
MIN_GAIN = 0.05
SCORE_BINS = 1000

STATISTICS = T.StructType([T.StructField(name, T.LongType()) for name in
                           ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")])


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for one text; all but the symbols are 0 for texts without a word."""
    data = as_bytes(text)
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    hashes = word_hashes(data)
    if not len(hashes):
        return 0, 0, symbols, 0, 0, 0
    again = repeated(window_hashes(hashes, PASSAGE_WORDS))
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (len(hashes), len(text) - (len(data) - len(data.translate(None, SPACES))), symbols,
            len(lines), len(lines) - len(set(lines)),
            int(covered(again, PASSAGE_WORDS, len(hashes)).sum()) if again.any() else 0)


@F.arrow_udf(STATISTICS)
def _statistics(texts: pa.Array) -> pa.Array:
    rows = np.array([text_statistics(text.as_py()) for text in texts], np.int64).reshape(-1, len(STATISTICS))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], STATISTICS.names)


def rule_statistics(text: Column) -> Column:
    """Struct of ``STATISTICS`` over a text column."""
    return _statistics(text)


def base_failed(statistics: Column) -> Column:
    """Whether a document is too short or mostly repeats itself."""
    return ((statistics["n_words"] < MIN_WORDS)
            | (100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * statistics["n_words"]))


# --- isolation forest ---------------------------------------------------------

def features(statistics: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Rates that do not depend on a document's length."""
    words = np.maximum(statistics["n_words"], 1)
    lines = np.maximum(statistics["n_lines"], 1)
    return {"symbols": np.log1p(statistics["n_symbols"] / words),
            "repeated words": statistics["n_repeat_words"] / words,
            "repeated lines": statistics["n_dup_lines"] / lines,
            "word length": np.log1p(statistics["word_chars"] / words)}


def average_path(rows: np.ndarray | int) -> np.ndarray:
    """Mean depth at which a random tree over so many rows isolates one of them."""
    rows = np.asarray(rows, float)
    inner = np.maximum(rows - 1, 1)
    return np.where(rows > 1, 2 * (np.log(inner) + np.euler_gamma) - 2 * inner / np.maximum(rows, 1), 0.0)


@dataclass
class Forest:
    """Random trees as arrays of nodes; node 0 of each tree is its root.

    An inner node sends points below ``value`` to the node ``left`` and the
    others to ``left + 1``. A leaf has ``left`` 0, and its ``value`` is the
    path length of the points that end there.
    """

    value: np.ndarray
    left: np.ndarray
    rows: int
    threshold: float = 2.0

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Anomaly score of each value between 0 and 1: the shorter its paths, the higher."""
        total = np.zeros(len(points))
        for value, left in zip(self.value, self.left):
            node = np.zeros(len(points), np.int64)
            while (inner := left[node] > 0).any():
                node = np.where(inner, left[node] + (points >= value[node]), node)
            total += value[node]
        return 2.0 ** (-total / len(self.value) / max(float(average_path(self.rows)), 1e-9))


def fit_forest(points: np.ndarray, trees: int = TREES, rows_per_tree: int = ROWS_PER_TREE,
               seed: int = SEED) -> Forest:
    """Trees of random splits, each over ``rows_per_tree`` of the given values."""
    random = np.random.default_rng(seed)
    rows = min(rows_per_tree, len(points))
    depth_limit = int(np.ceil(np.log2(max(rows, 2))))
    grown = []
    for _ in range(trees):
        nodes: list[tuple[float, int]] = [(0.0, 0)]
        waiting = [(0, random.choice(points, rows, replace=False), 0)]
        while waiting:
            node, own, depth = waiting.pop()
            low, high = own.min(), own.max()
            if depth == depth_limit or low == high:
                nodes[node] = (depth + float(average_path(len(own))), 0)
                continue
            # Above the lowest value, so that both sides have rows.
            split = high - random.random() * (high - low)
            nodes[node] = (split, len(nodes))
            below = own < split
            waiting += [(len(nodes), own[below], depth + 1), (len(nodes) + 1, own[~below], depth + 1)]
            nodes += [(0.0, 0), (0.0, 0)]
        grown.append(nodes)
    size = max(map(len, grown))
    table = np.array([nodes + [(0.0, 0)] * (size - len(nodes)) for nodes in grown])
    return Forest(table[:, :, 0], table[:, :, 1].astype(np.int64), rows)


def _arrays(statistics: pa.StructArray | pa.Table) -> dict[str, np.ndarray]:
    column = statistics.column if isinstance(statistics, pa.Table) else statistics.field
    return {name: column(i).to_numpy(zero_copy_only=False).astype(float) for i, name in enumerate(STATISTICS.names)}


def anomaly_scores(statistics: Column, forests: dict[str, Forest]) -> Column:
    """Array with each forest's score of a document, in the order of ``forests``."""
    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def score(values: pa.Array) -> pa.Array:
        rates = features(_arrays(values))
        table = np.column_stack([forest.scores(rates[name]) for name, forest in forests.items()])
        return pa.array(list(table), pa.list_(pa.float64()))

    return score(statistics)


def train(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", statistics_col: str = "statistics",
          label_col: str = "quality", max_good_loss: float = MAX_GOOD_LOSS) -> dict[str, Forest]:
    """Fit a forest per rate on the documents that pass the base rules, and calibrate its threshold.

    ``statistics`` has an id and a struct of ``STATISTICS`` per document and
    is read several times, so pass a stored table. A tree takes
    ``ROWS_PER_TREE`` rows, as the method asks; the rows for all trees are the
    ``TREES * ROWS_PER_TREE`` with the lowest hash of their id. Thresholds rest
    on all labelled rows. An id that is labelled twice counts with its higher
    label. Without labelled rows of both kinds nothing is rejected.
    """
    passed = statistics.where(~base_failed(F.col(statistics_col))).select(id_col, statistics_col)
    rows = (passed.orderBy(F.xxhash64(id_col, F.lit(SEED)), id_col).limit(TREES * ROWS_PER_TREE)
            .select(f"{statistics_col}.*").toArrow())
    if not rows.num_rows:
        return {}
    forests = {name: fit_forest(points) for name, points in features(_arrays(rows)).items()}
    marked = (labels.where(F.col(label_col).isin(0, 1))
              .groupBy(F.col(id_col).alias("_labelled")).agg(F.max(label_col).alias("_label")))
    binned = (passed.join(marked, F.col(id_col) == F.col("_labelled"))
              .select("_label", F.posexplode(anomaly_scores(F.col(statistics_col), forests)).alias("rate", "score"))
              .groupBy("rate", F.floor(F.col("score") * SCORE_BINS).cast("int").alias("bin"))
              .agg(F.sum("_label").alias("good"), F.sum(1 - F.col("_label")).alias("bad")).collect())
    for rate, forest in enumerate(forests.values()):
        forest.threshold = calibrated({row.bin: (row.good, row.bad) for row in binned if row.rate == rate},
                                      max_good_loss)
    return forests


def calibrated(bins: dict[int, tuple[int, int]], max_good_loss: float) -> float:
    """The threshold that rejects the largest share of bad documents beyond that of good ones.

    ``bins`` has the good and bad labelled documents per score bin. The answer
    is out of any score's reach if no threshold within the allowed loss gains
    ``MIN_GAIN``.
    """
    good, bad = (max(1, sum(counts[i] for counts in bins.values())) for i in (0, 1))
    best, threshold, lost, caught = MIN_GAIN, 2.0, 0, 0
    for score in sorted(bins, reverse=True):
        lost, caught = lost + bins[score][0], caught + bins[score][1]
        if lost <= max_good_loss * good and caught / bad - lost / good > best:
            best, threshold = caught / bad - lost / good, score / SCORE_BINS
    return threshold


def kept(statistics: Column, forests: dict[str, Forest]) -> Column:
    """False for documents that fail a base rule or reach a forest's threshold."""
    if not forests:
        return ~base_failed(statistics)
    thresholds = F.array(*(F.lit(forest.threshold) for forest in forests.values()))
    reached = F.exists(F.arrays_zip(anomaly_scores(statistics, forests).alias("score"), thresholds.alias("limit")),
                       lambda pair: pair["score"] >= pair["limit"])
    return ~base_failed(statistics) & ~reached


def with_verdicts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``statistics``, ``base_failed`` and ``kept`` of every document.

    Null and empty texts have no words and fail; repeated rows keep one result
    each. The statistics are stored once in the checkpoint folder, and the
    forests are fitted and applied from there.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    bound_text_batches(docs.sparkSession)
    statistics = docs.select(id_col, rule_statistics(F.col(text_col)).alias("statistics")).checkpoint()
    forests = train(statistics, labels, id_col)
    column = F.col("statistics")
    return statistics.withColumns({"base_failed": base_failed(column), "kept": kept(column, forests)})


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that pass, with all their columns unchanged.

    Texts stay where they are: their statistics are computed once to fit the
    forests and once to apply them, which needs no join back to the texts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    bound_text_batches(docs.sparkSession)
    statistics = docs.select(id_col, rule_statistics(F.col(text_col)).alias("statistics")).checkpoint()
    forests = train(statistics, labels, id_col)
    return docs.where(kept(rule_statistics(F.col(text_col)), forests))
