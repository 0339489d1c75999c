"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features are rates over its characters and
words, and those of the lines before and after it; the chain adds how likely a
good or bad line follows another. The forward-backward algorithm gives each
line's probability of being good, and their mean weighted by line length is
the document's score.

The field is trained on documents labelled as a whole: their lines take the
document's label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crewflow.llm.words import as_bytes

# At most so many labelled documents are used for training, those with the lowest hash of their id.
TRAINING_DOCS = 4000
# A longer training document weighs as much as one with so many lines, and is read in chains of that length.
TRAINING_LINES = 200
STEPS = 250
RATE = 0.1
PENALTY = 1e-4
EMPTY_SCORE = 0.5

SYMBOLS = b"#*$%&|<>{}[]\\^~=_+@/"
CAPITALS = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
OWN_FEATURES = 8


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line that has a word, a row per line, and the lines' lengths."""
    rows, lengths, seen = [], [], set()
    for line in as_bytes(text).split(b"\n"):
        words = line.split()
        if not words:
            continue
        count, size = len(words), len(line)
        rows.append((min(1.0, (size - len(line.translate(None, SYMBOLS))) / count),
                     min(1.0, line.count(b"!") / count),
                     (size - len(line.translate(None, CAPITALS))) / size,
                     (size - len(line.translate(None, DIGITS))) / size,
                     len(set(words)) / count, min(2.0, size / count / 10), np.log1p(count) / 5,
                     float(line in seen)))
        seen.add(line)
        lengths.append(size)
    own = np.array(rows, float).reshape(-1, OWN_FEATURES)
    padded = np.concatenate([np.zeros((1, OWN_FEATURES)), own, np.zeros((1, OWN_FEATURES))])
    return (np.column_stack([np.ones(len(own)), own, padded[:-2], padded[2:]]) if len(own)
            else np.empty((0, 3 * OWN_FEATURES + 1))), np.array(lengths, float)


@dataclass
class Field:
    """Weights of a good line's features, and scores of each step from a label to the next."""

    weights: np.ndarray
    steps: np.ndarray

    def marginals(self, features: np.ndarray, counts: np.ndarray,
                  shares: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and how often each step is expected in all chains.

        ``features`` has the lines of all documents in order and ``counts`` the
        lines of each document. All documents advance together, line by line;
        those that have ended drop out. Steps count by their document's share.
        """
        scores = np.column_stack([np.zeros(len(features)), features @ self.weights])
        starts = np.cumsum(counts) - counts
        order = np.argsort(-counts, kind="stable")
        starts, shares, counts = starts[order], np.broadcast_to(shares, counts.shape)[order], counts[order]
        running = [int(np.searchsorted(-counts, -step)) for step in range(counts[0] if len(counts) else 0)]
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        for step, active in enumerate(running):
            at = starts[:active] + step
            forward[at] = scores[at]
            if step:
                forward[at] += np.logaddexp(*(forward[at - 1, label, None] + self.steps[label] for label in (0, 1)))
        expected = np.zeros((2, 2))
        for step in range(len(running) - 1, 0, -1):
            at = starts[:running[step]] + step
            after = scores[at] + backward[at]
            backward[at - 1] = np.logaddexp(*(after[:, label, None] + self.steps[:, label] for label in (0, 1)))
            both = forward[at - 1][:, :, None] + self.steps + after[:, None, :]
            both = np.exp(both - both.max(axis=(1, 2), keepdims=True))
            expected += np.tensordot(shares[:len(at)], both / both.sum(axis=(1, 2), keepdims=True), 1)
        difference = (forward + backward) @ np.array([1.0, -1.0])
        return 1 / (1 + np.exp(np.clip(difference, -500, 500))), expected


def fit(documents: list[tuple[np.ndarray, int]], steps: int = STEPS) -> Field:
    """Maximise the likelihood of the lines' labels, with documents as (features, label).

    Documents of the rarer label weigh more, so that both labels count the
    same. All lines are used, and those of a document with more than
    ``TRAINING_LINES`` weigh less. With one label or none in the data, the
    field is undecided.
    """
    chains = [(lines[at:at + TRAINING_LINES], label, min(1.0, TRAINING_LINES / len(lines)))
              for lines, label in documents for at in range(0, len(lines), TRAINING_LINES)]
    width = 3 * OWN_FEATURES + 1
    field = Field(np.zeros(width), np.zeros((2, 2)))
    if len({label for _, label, _ in chains}) < 2:
        return field
    groups = []
    for label in (0, 1):
        own = [lines for lines, its, _ in chains if its == label]
        shares = np.array([share for _, its, share in chains if its == label])
        features, counts = np.concatenate(own), np.array([len(lines) for lines in own])
        seen = np.zeros((2, 2))
        seen[label, label] = (counts - 1) @ shares
        groups.append((features, counts, shares, np.repeat(shares, counts), label, seen, 0.5 / (counts @ shares)))
    moments = [np.zeros((2, width + 4)), 0]
    for number in range(1, steps + 1):
        gradient = -PENALTY * np.concatenate([field.weights, field.steps.ravel()])
        for features, counts, shares, line_shares, label, seen, weight in groups:
            good, expected = field.marginals(features, counts, shares)
            gradient += weight * np.concatenate([((label - good) * line_shares) @ features, (seen - expected).ravel()])
        moments[0] = np.array([0.9, 0.99])[:, None] * moments[0] + np.stack([0.1 * gradient, 0.01 * gradient ** 2])
        first, second = moments[0] / (1 - np.array([0.9, 0.99]) ** number)[:, None]
        change = RATE * first / (np.sqrt(second) + 1e-8)
        field = Field(field.weights + change[:width], field.steps + change[width:].reshape(2, 2))
    return field


def quality_score(text: Column, field: Field) -> Column:
    """Score of each text between 0 and 1, the higher the better; ``EMPTY_SCORE`` for texts without a word."""
    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        results = np.full(len(texts), EMPTY_SCORE)
        for at in range(0, len(texts), 500):
            lines = [line_features(text.as_py()) for text in texts.slice(at, 500)]
            counts = np.array([len(lengths) for _, lengths in lines])
            good, _ = field.marginals(np.concatenate([features for features, _ in lines]), counts)
            weights = np.concatenate([lengths for _, lengths in lines])
            ends, sums, all_sums = np.cumsum(counts), *(np.concatenate([[0], np.cumsum(v)]) for v in (good * weights, weights))
            filled = np.flatnonzero(counts)
            results[at + filled] = ((sums[ends] - sums[ends - counts])[filled]
                                    / (all_sums[ends] - all_sums[ends - counts])[filled])
        return pa.array(np.clip(results, 0, 1))

    return score(text)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> Field:
    """Fit a field on up to ``TRAINING_DOCS`` labelled documents; labels other than 0 and 1 are ignored."""
    chosen = (labels.where(F.col(label_col).isin(0, 1))
              .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(TRAINING_DOCS))

    @F.arrow_udf(T.BinaryType())
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([line_features(text.as_py())[0].tobytes() for text in texts], pa.binary())

    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id")
            .select("_id", "_label", features(F.col("_text")).alias("lines")).collect())
    rows.sort(key=lambda row: (row._id, row.lines))
    return fit([(np.frombuffer(row.lines).reshape(-1, 3 * OWN_FEATURES + 1), row._label) for row in rows])
