"""Ranked search, the filter audit and packing against direct models, on small made-up texts."""

from __future__ import annotations

import json
import math
import os
import re
from collections import Counter, defaultdict
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crewflow.llm import filter_audit, jobs, packing, ranked_search
from test_corpus_operators import LOWER, WORD, docs, made_up_rows, no_docs, prose  # the fixtures among them

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def ranked(rows: list[tuple], queries: list[tuple], best: int = 10) -> list[tuple]:
    """Scores of every document for every query, straight from the formula."""
    counted = [(doc, Counter(terms_of(text))) for doc, text in rows]
    documents, length = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holders = Counter(term for _, c in counted for term in c)
    result = []
    for query, text in set(queries):
        scores = []
        for doc, counts in counted:
            damping = 25 + 75 * counts.total() * documents // length
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[term] + 1)))
                        * (10 ** 9 * counts[term] // (1000 * counts[term] + 8 * damping)) for term in terms_of(text))
            if score and doc is not None:
                scores.append((-score, doc))
        result += [(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(result)


def search(docs, queries) -> list[tuple]:
    asked = docs.sparkSession.createDataFrame(queries, "item_id int, text string")
    return sorted(map(tuple, ranked_search.best_documents(docs, ranked_search.build_index(docs), asked).collect()))


def test_search_equals_scoring_every_document(docs, no_docs):
    queries = [(1, prose(1, 12)), (1, prose(1, 12)), (2, "Two WORDS two"), (3, None), (4, "?!"), (5, "nowhere"),
               (6, prose(5, 3)), (7, "é 漢字 here a b c d e f g h")]
    rows = [(row.doc_id, row.text) for row in docs.collect()]
    assert search(docs, queries) == ranked(rows, queries)
    assert search(no_docs, queries) == []


def test_search_ranks_many_ties_by_id_and_skips_documents_without_one(spark):
    # Made-up texts over few words, so that scores tie and terms repeat; a third are copies.
    rows = [(None if i % 50 == 9 else 3000 - i, "b a" if i % 3 == 0 else prose(i % 40, 1 + i % 25).replace("g", " a "))
            for i in range(3000)]
    queries = [(i, prose(i, 8).replace("g", " a ")) for i in range(12)] + [(99, "a b b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert search(docs, queries) == ranked(rows, queries)


def test_search_reads_the_index_again_only_for_queries_whose_documents_were_dropped(spark, monkeypatch):
    searched, candidates = [], ranked_search._candidates

    def noted(index, queries, asked, *marks):
        searched.append([queries.ids[query] for query in asked])
        return candidates(index, queries, asked, *marks)

    monkeypatch.setattr(ranked_search, "_candidates", noted)
    # Made-up texts. Two and three times "a" have one bound, so the task first keeps those with two, which come first.
    rows = [(i, "a a x" if i < 30 else "a a a") for i in range(60)] + [(i, f"b {'c ' * i}") for i in range(60, 72)]
    rows += [(None, "a a a"), (70, None), (71, "b"), (71, "b"), (72, "")]
    queries = [(1, "a"), (2, "b c"), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = search(docs, queries)
    assert [row[2] for row in found if row[0] == 1] == list(range(30, 40))
    assert found == ranked(rows, queries)
    assert [sorted(ids) for ids in searched] == [[1, 2, 3], [1]]


def test_search_joins_by_a_shuffle_when_many_documents_must_be_scored(docs, monkeypatch):
    rows = [(row.doc_id, row.text) for row in docs.collect()]
    monkeypatch.setattr(ranked_search, "BROADCAST_DOCS", 0)
    monkeypatch.setattr(ranked_search, "BLOCK_WORDS", 5)
    queries = [(1, prose(1, 12)), (2, "two"), (6, prose(5, 3))]
    assert search(docs, queries) == ranked(rows, queries)


def audited(rows: list[tuple], labels: dict[int, tuple[int, int]]) -> dict[tuple, tuple]:
    """Every order of the filters run one document at a time."""
    first = {}
    for doc, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", doc), doc)
    parts = defaultdict(list)
    for doc, text, lang, *_ in rows:
        text, words = text or "", WORD.findall(text or "")
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < doc}
        parts[lang or ""].append(({name for name in fails if fails[name]}, *labels.get(doc, (0, 0))))
    result, removals = {}, Counter()
    for part, found in parts.items():
        for order in permutations("ABCDE"):
            left = found
            for step, name in enumerate(order, 1):
                removed = [row for row in left if name in row[0]]
                left = [row for row in left if name not in row[0]]
                removals[part, name] += len(removed)
                result[part, "".join(order), step] = (
                    len(left), len(removed), sum(name in row[0] for row in found) - len(removed),
                    sum(row[0] == {name} for row in found), sum(row[1] == 1 for row in removed),
                    sum(row[2] == 1 for row in removed))
    return {key: (*row, removals[key[0], key[1][key[2] - 1]]) for key, row in result.items()}


def test_audit_equals_running_every_order(docs, no_docs):
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(12)}
    # A made-up second label row and one of a document that does not exist.
    table = docs.sparkSession.createDataFrame([(i, *row) for i, row in labels.items()] + [(0, None, None), (77, 1, 1)],
                                              "doc_id long, quality int, toxic int")
    found = filter_audit.audit_documents(docs, table).collect()
    assert {tuple(row)[:3]: tuple(row)[3:] for row in found} == audited(made_up_rows(), labels)
    assert len(found) == 2 * 120 * 5
    assert filter_audit.audit_documents(no_docs, table).count() == 0


def test_documents_without_an_id_are_copies_only_of_those_with_one(spark):
    rows = [(None, "x", "en"), (None, "x", "fr"), (5, "x", "fr"), (None, "y", "en"), (None, "y", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = filter_audit.failure_counts(docs, labels, {}, F.col("lang")).collect()
    assert sorted((row.part, row.mask, row.documents) for row in found) == [("en", 0, 2), ("en", 1, 1), ("fr", 0, 1),
                                                                            ("fr", 1, 1)]


def test_paths_through_the_lattice_add_up_to_all_orders():
    reaching, leaving = filter_audit.path_counts(4)
    assert reaching[-1] == leaving[0] == math.factorial(4)
    for size in range(5):
        assert sum(reaching[s] * leaving[s] for s in range(16) if s.bit_count() == size) == math.factorial(4)


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY), encoding="utf-8") as file:
        return file.read()


def test_pieces_rebuild_every_document_and_fill_every_sequence(docs, no_docs, definition):
    tokenizer = Tokenizer.from_str(definition)
    pieces = packing.pack(docs, definition, sequence=64).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for row in pieces:
        assert len(row.ids) == 4 * row.length
        found[row.id].append((row.start, bytes(row.ids), row.doc_tokens))
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc, text, *_ in set(made_up_rows()):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_TEXT], "<u4")
        copies = made_up_rows().count(next(row for row in made_up_rows() if row[0] == doc))
        assert {tokens for *_, tokens in found[doc]} == {len(ids)}
        assert sum(len(data) for _, data, _ in found[doc]) == copies * ids.nbytes
        assert all(data == ids[start:start + len(data) // 4].tobytes() for start, data, _ in found[doc])
    assert sorted(sequences) == list(range(len(sequences)))
    for number, parts in sequences.items():
        ends = [offset + length for offset, length in sorted(parts)]
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 64 or number == len(sequences) - 1
    assert packing.pack(no_docs, definition).count() == 0


class Recorder:
    """A tokenizer that notes what it is asked to encode."""

    def __init__(self, tokenizer, asked):
        self.tokenizer, self.asked = tokenizer, asked

    def encode_batch_fast(self, texts, **options):
        self.asked += [word for text in texts for word in ([text] if isinstance(text, str) else text)]
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_a_word_is_encoded_once_for_all_its_spellings(definition):
    # Made-up words with capitals, signs, marks that combine and letters whose lower case is special.
    texts = ["Crew crew. CREW!! crew", "don't Crew's 'S' it'll' CREW12", "ÀÉ, Straße J̌x Σας. İ. É naïve-ness × º.",
             "a\tb\x0bc\n\nd  E", "x<|endoftext|>", "", None]
    expected = [Tokenizer.from_str(definition).encode(text or "", add_special_tokens=False).ids for text in texts]
    chunks = packing.ChunkTokenizer(definition)
    assert [ids.tolist() for ids in chunks.encode(pa.array(texts))] == expected
    chunks, asked = packing.ChunkTokenizer(definition), []
    chunks.tokenizer, chunks.words = Recorder(chunks.tokenizer, asked), Recorder(chunks.words, asked)
    chunks.encode(pa.array(texts[:1]))
    assert sorted(asked) == ["", "!!", ".", "crew"]


def test_a_vocabulary_that_tells_capitals_apart_keeps_them_apart(definition):
    steps = json.loads(definition)
    steps["normalizer"]["normalizers"].pop()
    tokenizer = Tokenizer.from_str(json.dumps(steps))
    found = packing.ChunkTokenizer(json.dumps(steps)).encode(pa.array(["Crew crew. CREW!!"]))
    assert found[0].tolist() == tokenizer.encode("Crew crew. CREW!!", add_special_tokens=False).ids


def test_the_curve_visits_every_cell_once_and_moves_one_step_at_a_time():
    for dimensions, bits in ((2, 4), (3, 3)):
        cells = np.array(list(product(range(2 ** bits), repeat=dimensions)))
        keys = packing.hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_similar_documents_share_sequences(spark, definition):
    # Made-up texts on four subjects, each with its own small vocabulary.
    subjects = [prose(100 + i, 30).split() for i in range(4)]
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(subjects[i % 4], 80))) for i in range(200)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), definition, sequence=1024).collect()
    order = [row.id % 4 for row in sorted(pieces, key=lambda row: (row.sequence_id, row.offset))]
    assert sum(a != b for a, b in zip(order, order[1:])) < len(order) / 5
