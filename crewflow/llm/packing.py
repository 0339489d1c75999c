"""Packs documents into token sequences of one length, similar documents next to each other.

Each document's tokens are hashed into a vector, which a fixed random
projection reduces to a few coordinates. The Hilbert curve through that space
puts them in a line: neighbours on the curve are neighbours in the space.
Documents are range-sorted by their place on it and laid end to end, and the
line is cut into sequences. So a sequence holds related texts, and only the last one needs padding.

The sort moves each document's tokens once, spread by ranges of the curve and
of ids, so that copies, which share a place, are spread too. A
table of one total per range then gives every document its place in the line.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crewflow.session import ensure_checkpoint_dir

SEQUENCE = 4096
END_OF_TEXT = 2
DIMENSIONS, BITS = 3, 20
_DOCS_AT_ONCE = 500
_WORDS_AT_ONCE = 200
_MOST_CHUNKS = 2_000_000

# Steps that lower-case a text and take each run of letters by itself, and how a word's last token ends.
_LOWER_WORDS = [("NFC", None), ("Replace", r"\s+"), ("Lowercase", None),
                ("Split", r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"), ("ByteLevel", None)]
_WORD_END = "</w>"
# A word of letters that have one lower-case form and join with nothing that may follow here, and signs after it.
_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-@\[-`{-~]*)")

_TOKENIZERS: dict[int, "ChunkTokenizer"] = {}


def word_tokenizer(definition: str) -> Tokenizer | None:
    """The tokenizer without the steps that leave a lower-case word as it is; none if it may have other steps."""
    steps = json.loads(definition)
    lowering = (steps.get("normalizer") or {}).get("normalizers", [])
    cutting = (steps.get("pre_tokenizer") or {}).get("pretokenizers", [])
    found = [(step["type"], step.get("pattern", {}).get("Regex")) for step in [*lowering, *cutting]]
    if found != _LOWER_WORDS or steps["model"].get("end_of_word_suffix") != _WORD_END:
        return None
    return Tokenizer.from_str(json.dumps(steps | {"normalizer": None, "pre_tokenizer": cutting[1]}))


class ChunkTokenizer:
    """Token ids of texts by a vocabulary that never joins characters across white space.

    Chunks between spaces are then independent, and each is encoded once and
    remembered. If the vocabulary also ignores case and parts words from signs,
    a word is encoded once for all its spellings with capitals and signs after it.
    """

    def __init__(self, definition: str):
        # A task has one core, so threads of its own would only get in the way of other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.words = word_tokenizer(definition)
        if self.words:
            self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
            self.ends_word[[number for token, number in self.tokenizer.get_vocab().items()
                            if token.endswith(_WORD_END)]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, tokenizer: Tokenizer, chunks: set[str]) -> None:
        new = list(chunks.difference(self.known))
        for chunk, encoding in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[chunk] = array("I", encoding.ids).tobytes()

    def _learn_words(self, words: set[str]) -> None:
        """Encode lower-case words many at a time, which saves a result object for each."""
        new = list(words.difference(self.known))
        groups = [new[at:at + _WORDS_AT_ONCE] for at in range(0, len(new), _WORDS_AT_ONCE)]
        found = self.words.encode_batch_fast(groups, is_pretokenized=True, add_special_tokens=False)
        for group, encoding in zip(groups, found):
            ids = np.array(encoding.ids, np.uint32)
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            data = ids.tobytes()
            for word, first, last in zip(group, [0, *ends[:-1]], ends, strict=True):
                self.known[word] = data[first:last]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        rows = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        chunks = rows.flatten().dictionary_encode()
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > _MOST_CHUNKS:
            self.known.clear()
        new = set(distinct).difference(self.known)
        if self.words:
            parts = {chunk: (match[1].lower(), match[2]) for chunk in new if (match := _WORD.fullmatch(chunk))}
            self._learn_words({word for word, _ in parts.values()})
            self._learn(self.tokenizer, {signs for _, signs in parts.values()})
            for chunk, (word, signs) in parts.items():
                self.known[chunk] = self.known[word] + self.known[signs]
        self._learn(self.tokenizer, new)
        encoded = [self.known[chunk] for chunk in distinct]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        # The ids of all distinct chunks lie one after another; each chunk of a text takes its stretch of them.
        at, ends = chunks.indices.to_numpy(), np.cumsum(sizes)
        reached = np.concatenate([[0], np.cumsum(sizes[at])])
        places = np.repeat((ends - sizes)[at] - reached[:-1], sizes[at]) + np.arange(reached[-1])
        ids = np.frombuffer(b"".join(encoded), np.uint32)[places]
        edges = reached[rows.offsets.to_numpy()]
        return [ids[first:last] for first, last in zip(edges[:-1], edges[1:])]


def _chunk_tokenizer(definition: str) -> ChunkTokenizer:
    """The tokenizer of a definition, built once for each Python process."""
    key = hash(definition)
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = ChunkTokenizer(definition)
    return _TOKENIZERS[key]


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points with coordinates below ``2**bits``, a row for each.

    From the top bit down, each coordinate's bit tells whether the smaller
    cube below is mirrored or has two axes swapped. What remains is a Gray
    code, whose bits are decoded and interleaved.
    """
    axes = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            mirrored = (axis >> bit & 1).astype(bool)
            swap = np.where(mirrored, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(mirrored, below, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes)
    flips = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= flips
    keys = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> bit & 1)
    return keys


def projection(vocabulary: int, dimensions: int = DIMENSIONS) -> np.ndarray:
    """A fixed random direction for each token id."""
    return np.random.default_rng(0).standard_normal((vocabulary, dimensions))


def curve_keys(documents: list[np.ndarray], directions: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the curve of each document, given as token ids; a document without tokens is in the middle.

    A token weighs by the logarithm of its count. The length of a vector is
    divided out, so coordinates of any text are of the order of 1.
    """
    points = np.zeros((len(documents), directions.shape[1]))
    for row, ids in enumerate(documents):
        if len(ids):
            tokens, counts = np.unique(ids, return_counts=True)
            weights = np.log1p(counts)
            points[row] = weights @ directions[tokens] / np.sqrt(weights @ weights)
    shares = (1 + points / (1 + np.abs(points))) / 2
    return hilbert_keys(np.minimum(shares * 2 ** bits, 2 ** bits - 1), bits)


def tokenised(docs: DataFrame, definition: str, id_col: str, text_col: str) -> DataFrame:
    """``id, ids, n_tokens, curve`` per document; ``ids`` are little-endian, 16 bits each if the vocabulary allows."""
    vocabulary = Tokenizer.from_str(definition).get_vocab_size()
    kind = _id_type(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, directions = _chunk_tokenizer(definition), projection(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, _DOCS_AT_ONCE):
                part = batch.slice(at, _DOCS_AT_ONCE)
                ids = tokenizer.encode(part.column(1))
                whole = [np.append(row, END_OF_TEXT).astype(kind) for row in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([row.tobytes() for row in whole], pa.binary()),
                     pa.array([len(row) for row in whole], pa.int64()), pa.array(curve_keys(ids, directions))],
                    ["id", "ids", "n_tokens", "curve"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(encode, f"id {id_type}, ids binary, n_tokens long, curve long"))


def _id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def pack(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
         sequence: int = SEQUENCE) -> DataFrame:
    """``id, start, length, ids, doc_tokens, sequence_id, offset`` for each piece of a document in a sequence.

    ``definition`` is the tokenizer's file as text. A document's tokens end
    with ``END_OF_TEXT``, so one without text is that token alone. A document
    is cut where a sequence ends, and every token lies in exactly one piece:
    ``start`` tokens of its document lie before the piece, ``offset`` tokens of
    the sequence do. ``ids`` holds the piece's tokens as little-endian 32-bit
    numbers. All sequences but the last are full. Repeated rows are packed like different documents.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    kind = _id_type(Tokenizer.from_str(definition).get_vocab_size())
    id_type = docs.schema[id_col].dataType.simpleString()
    # Stored, so that choosing the ranges doesn't tokenise everything a second time.
    tokens = tokenised(docs, definition, id_col, text_col).checkpoint()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    line = (tokens.repartitionByRange(partitions, "curve", "id").sortWithinPartitions("curve", "id")
            .select("id", "ids", "n_tokens", F.spark_partition_id().alias("part")).checkpoint())
    totals = np.zeros(partitions + 1, np.int64)
    for part, total in line.groupBy("part").agg(F.sum("n_tokens")).collect():
        totals[part + 1] = total
    begins = np.cumsum(totals)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            if at is None and batch.num_rows:
                at = int(begins[batch.column(3)[0].as_py()])
            rows = []
            for doc, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(data.as_buffer(), kind).astype("<u4")
                start = 0
                while start < len(ids):
                    length = min(len(ids) - start, sequence - at % sequence)
                    rows.append((doc, start, length, ids[start:start + length].tobytes(), len(ids),
                                 at // sequence, at % sequence))
                    start, at = start + length, at + length
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.schema.field(0).type), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.binary()),
                 *(pa.array(column, pa.int64()) for column in columns[4:])],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return line.mapInArrow(cut, f"id {id_type}, start long, length long, ids binary, doc_tokens long, "
                                "sequence_id long, offset long")
