"""Corpus operators against direct models of what they promise, on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crewflow.llm import (decontamination, html_text, line_quality, mixing, near_duplicates, quality_rules,
                          repeated_text, sharding, token_totals, warc)
from crewflow.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, size long, statistics string"


def prose(seed: int, words: int) -> str:
    dealt = random.Random(seed)
    return " ".join("".join(dealt.choices("abcdefgh", k=dealt.randint(2, 7))) for _ in range(words))


def made_up_rows() -> list[tuple]:
    """Near and exact copies, shared passages, short, blank, long and null texts, and a repeated row."""
    base, passage = prose(1, 120), prose(2, 40)
    texts = [base, base, base + " one more", base.replace(" ", "\n", 3).upper(), prose(3, 60) + "\n" + passage,
             passage + " " + prose(4, 50), None, "", "  \n\t", "two words", "Two  Words", "é ü ß 漢字 " * 30,
             "x" * 500, prose(5, 30_000), "a | b & c # " * 12 + prose(6, 60), "same line here\n" * 20]
    rows = [(i, text, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", None, -i, 7, "taken")
            for i, text in enumerate(texts)]
    return rows + [rows[4]]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs) -> list[tuple]:
    return [(row.doc_id, row.text) for row in docs.collect()]


def test_statistics_equal_a_direct_count(docs, no_docs):
    def model(text):
        text = text or ""
        words = WORD.findall(text)
        windows = {}
        for i in range(len(words) - 7):
            windows.setdefault(tuple(words[i:i + 8]), []).append(i)
        again = {j for found in windows.values() if len(found) > 1 for i in found for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
                len(lines) - len(set(lines)), len(again))

    labels = docs.sparkSession.createDataFrame([(0, 1), (14, 0), (14, None)], "doc_id long, quality int")
    found = quality_rules.with_verdicts(docs, labels).collect()
    expected = {i: model(text) for i, text in texts_of(docs)}
    assert len(found) == 17 and all(tuple(row.statistics) == expected[row.doc_id] for row in found)
    assert all(not row.kept for row in found if row.base_failed)
    assert quality_rules.keep_good(docs, labels).columns == docs.columns
    assert quality_rules.with_verdicts(no_docs, labels).count() == 0


def test_forest_scores_outliers_higher():
    values = np.concatenate([np.random.default_rng(1).normal(0, 1, 2000), [30.0]])
    scores = quality_rules.fit_forest(values).scores(values)
    assert scores[-1] > np.quantile(scores[:-1], 0.99)
    assert quality_rules.calibrated({500: (99, 0), 900: (1, 50)}, 0.02) == 0.9
    assert quality_rules.calibrated({500: (99, 50), 900: (1, 0)}, 0.02) > 1


def test_near_duplicates_equal_all_pairs(docs, no_docs):
    sets = {}
    for i, text in texts_of(docs):
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted(map(tuple, found)) == sorted((i, len(sets[i]), group[i]) for i, _ in texts_of(docs))
    assert {row.doc_id for row in near_duplicates.keep_one_each(docs).collect()} == {
        i for i in sets if group[i] == i}
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_rows_that_share_an_id_are_kept_by_their_text(spark):
    copied, clean = prose(11, 80), prose(12, 80)
    rows = [(1, copied), (2, copied + " more"), (2, clean), (2, clean), (3, None), (3, None), (4, copied)]
    kept = near_duplicates.keep_one_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, copied), (2, clean), (3, None), (3, None)])


def test_columns_named_like_internal_ones_are_kept(spark):
    copied, clean = prose(11, 80), prose(12, 80)
    rows = [(1, copied, "a", 1), (2, copied, "b", 2), (2, clean, "c", 3), (3, clean + " x", "d", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, _set int")
    assert sorted(map(tuple, near_duplicates.keep_one_each(docs).collect())) == [rows[0], rows[2]]
    field = line_quality.train(docs, spark.createDataFrame([(1, 1), (3, 0)], "doc_id long, quality int"))
    assert field.weights.any()


def test_texts_hashed_together_have_the_shingles_of_each_alone(monkeypatch):
    rng = random.Random(3)
    texts = [None, "", " \n ", "One two", "a b c d e", "\u00c4 b\tC d e\u00a0f g h a b c d e",
             *(" ".join(rng.choices("abcDEF", k=rng.randrange(60))) for _ in range(60))]
    calls = []
    bounds = near_duplicates.word_bounds
    monkeypatch.setattr(near_duplicates, "word_bounds", lambda *args: calls.append(1) or bounds(*args))
    for most_bytes in (1 << 18, 400):
        monkeypatch.setattr(near_duplicates, "BYTES_AT_ONCE", most_bytes)
        found = [values.tolist() for values in near_duplicates.shingle_sets(pa.array(texts))]
        assert found == [near_duplicates.shingles(text).tolist() for text in texts]
        assert len(calls) <= len(texts) // 8


def test_sketches_rule_out_no_similar_pair():
    dealt = np.random.default_rng(8)
    draw = lambda count: dealt.integers(0, 1 << 63, count).astype(np.uint64)
    sets = []
    for size in (1, 2, 5, 17, 30, 33, 60, 64, 70, 400, 520, 3000):
        base = draw(size)
        # Unrelated sets of that size, and copies that lack or add about as much as they may.
        sets += [draw(size), base, base[:math.ceil(0.8 * size)], np.concatenate([base, draw(size // 4)])]
    sets = [np.unique(values) for values in sets]
    sizes, sketches = np.array([len(values) for values in sets]), [near_duplicates.sketch(values) for values in sets]
    marks = near_duplicates.possible_partners(sizes, sketches, 80)
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            shared = len(np.intersect1d(one, other))
            if 100 * shared >= 80 * (len(one) + len(other) - shared):
                assert marks[i] and marks[j]
                assert marks[i] == marks[j]
                assert near_duplicates.possible_partners(sizes[[i, j]], [sketches[i], sketches[j]], 80).all()
    large = np.flatnonzero(sizes >= 400)[::4]
    assert not near_duplicates.possible_partners(sizes[large], [sketches[i] for i in large], 80).any()


def test_near_copies_that_meet_in_several_regions_are_compared_once():
    dealt = np.random.default_rng(5)
    draw = lambda: np.unique(dealt.integers(0, 1 << 63, 400).astype(np.uint64))
    one = draw()
    sets = {1: one, -2: one[:380], 3: draw(), 4: draw()}
    met = [(region, key) for region, keys in ((7, (1, -2, 3)), (8, (1, -2)), (9, (1, 3, 4))) for key in keys]
    batch = pa.RecordBatch.from_pylist([{"region": region, "set": key, "n_shingles": len(sets[key]),
                                         "sketch": near_duplicates.sketch(sets[key])} for region, key in met])
    kept = [tuple(row.values()) for found in near_duplicates._with_partners(80)([batch]) for row in found.to_pylist()]
    assert {key for key, _ in kept} == {1, -2}
    assert len(set(kept)) == 2 and len({region for _, region in kept}) == 1


def test_a_large_region_connects_what_all_pairs_connect():
    dealt = np.random.default_rng(3)
    base = np.sort(dealt.choice(1 << 40, 60, replace=False).astype(np.uint64))
    sets = [np.unique(np.concatenate([base[dealt.random(60) > share], dealt.choice(1 << 40, 4).astype(np.uint64)]))
            for share in dealt.uniform(0, 0.35, 150)]
    region = near_duplicates.Region(sets, 80)
    region.join()
    group = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b in range(a):
            shared = len(np.intersect1d(one, sets[b]))
            if 100 * shared >= 80 * (len(one) + len(sets[b]) - shared) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    same = lambda labels: {tuple(np.flatnonzero(np.array(labels) == label)) for label in set(labels)}
    assert same(region.group.tolist()) == same(group)


def test_near_copies_with_many_outliers_are_joined_quickly():
    dealt = np.random.default_rng(4)
    base = dealt.choice(1 << 40, 400, replace=False).astype(np.uint64)
    # Made-up copies of one text: most miss a few shingles of it, every eighth misses a third.
    sets = [np.unique(np.concatenate([base[dealt.random(400) > (0.33 if i % 8 == 0 else 0.02)],
                                      dealt.choice(1 << 40, 9).astype(np.uint64)])) for i in range(4000)]
    region = near_duplicates.Region(sets, 80)
    began = time.process_time()
    region.join()
    assert time.process_time() - began < 10
    sizes = np.unique(region.group, return_counts=True)[1]
    assert sizes.max() == 3500 and len(sizes) == 501


def test_shared_shingles_are_counted_across_batches():
    texts = [prose(8, 40) + " " + prose(20 + i, 5) for i in range(6)]
    batches = [pa.RecordBatch.from_pydict({"id": [i], "text": [text]}) for i, text in enumerate(texts)]
    rows = [row for batch in near_duplicates._describe(iter(batches)) for row in batch.to_pylist()]
    assert [row["id"] for row in rows if row["shingle"] is None] == list(range(6))
    assert [row["n_shingles"] for row in rows if row["shingle"] is not None] == [6] * 36


def test_texts_reach_python_in_batches_of_bounded_size(spark):
    session = spark.newSession()
    docs = session.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 1000).alias("text"))
    quality_rules.keep_good(docs, session.createDataFrame([], "doc_id long, quality int"))
    rows = docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]}) for batch in batches),
                           "bytes long").collect()
    assert sum(row.bytes for row in rows) > 15_000_000 and max(row.bytes for row in rows) < 5_000_000


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40), (None, 3), (7, 7)], "node long, other long")
    found = dict(map(tuple, components(links).collect()))
    assert found == {i: 0 for i in range(1, 21)} | {50: 40}


def test_repeated_strings_equal_a_scan_in_order(docs, no_docs):
    seen, expected = set(), {}
    for i, text in sorted(set(texts_of(docs)), key=lambda row: row[0]):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                mask[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        runs = sum(1 for k, bit in enumerate(mask) if bit and not (k and mask[k - 1]))
        expected[i] = (len(data), sum(mask), runs, bytes(b for b, bit in zip(data, mask) if not bit))
    found = repeated_text.remove_repeats(docs).collect()
    assert len(found) == 17
    assert all((row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == expected[row.doc_id] for row in found)
    assert repeated_text.remove_repeats(no_docs).count() == 0


def test_passages_repeated_between_other_texts_are_removed_to_the_byte(spark):
    shared = [prose(50 + n, 60)[:length] for n, length in enumerate((60, 99, 100, 101, 137, 138, 139, 176, 250))]
    texts = [" ".join(prose(n * 9 + k + seed, 25) + part for k, part in enumerate(shared[n % 2:]))
             for n in range(4) for seed in (1000, 2000)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        again = [k for k in range(len(text) - 99) if text[k:k + 100] in seen]
        seen.update(text[k:k + 100] for k in range(len(text) - 99))
        expected[i] = len({at for k in again for at in range(k, k + 100)})
    result = repeated_text.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {row.doc_id: row.n_removed for row in result.collect()} == expected
    assert sum(expected.values()) > 5000
    # The texts are shuffled once, though they are looked at again after their strings were compared.
    assert "ReusedExchange" in result._jdf.queryExecution().executedPlan().toString()


def test_texts_that_only_share_phrases_have_no_strings_to_compare():
    phrases = [prose(70 + n, 30)[:60] for n in range(20)]
    one, other = (repeated_text.text_spans(np.frombuffer("".join(
        prose(seed + n, 40) + phrase for n, phrase in enumerate(phrases)).encode(), np.uint8)) for seed in (3000, 4000))
    assert set(one.anchors) & set(other.anchors)
    for half in (0xFFFFFFFFFF << 24, 0xFFFF << 48 | 0xFFFFFF):
        assert not {int(side) & half for side in one.sides} & {int(side) & half for side in other.sides}


def test_passages_of_a_test_set_are_found_word_for_word(docs, no_docs):
    rows = dict(texts_of(docs))
    words = WORD.findall(rows[4])
    items = [("whole", " ".join(words[30:45]).upper()), ("short", "TWO, words!"), ("none", "..."), (None, None)]
    tests = decontamination.TestSet(docs.sparkSession.createDataFrame(items, "item_id string, text string"))
    found = decontamination.digest(decontamination.find_passages(docs, tests)).collect()
    assert {row.doc_id: (row.n_hit, row.n_items) for row in found if row.contaminated} == {
        4: (15, 1), 9: (2, 1), 10: (2, 1)}
    assert next(row for row in found if row.doc_id == 9).items_sha256 == hashlib.sha256(b"short").hexdigest()
    assert decontamination.without_passages(docs, tests).count() == 13
    edited = docs.sparkSession.createDataFrame([(1, " ".join(words[30:36] + ["new"] + words[36:45]))], "doc_id long, text string")
    exact, near = (decontamination.find_passages(edited, tests, slack=slack).first().matches for slack in (0, 1))
    assert not exact and near
    assert decontamination.find_passages(no_docs, tests).count() == 0


def test_items_with_a_common_prompt_are_searched_for_once(spark):
    prompt = prose(31, 40)
    items = [(f"i{n:04}", f"{prompt} {prose(100 + n, 12)}") for n in range(1000)]
    texts = [f"{prose(32, 20)} {prompt} {prose(33, 20)}"] * 300 + [items[7][1], prose(34, 50), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = decontamination.TestSet(spark.createDataFrame(items, "item_id string, text string"))
    words = decontamination.cut_windows(tests.block(0), tests.vocabulary)
    assert len(words.groups) <= 31 + 1000 * 12  # 1000 items have 43 windows each
    found = {row.doc_id: row for row in decontamination.digest(decontamination.find_passages(docs, tests)).collect()}
    every = hashlib.sha256(",".join(item for item, _ in items).encode()).hexdigest()
    assert all(tuple(found[i])[2:] == (40, 1000, every, True) for i in range(300))
    assert (found[300].n_hit, found[300].n_items) == (52, 1000)
    assert found[301].n_hit == found[302].n_hit == 0


def test_mix_meets_targets_within_the_limit(spark, docs, no_docs):
    sizes = spark.createDataFrame([("a", 1), ("b", 100), (None, 99)], "source string, size long")
    targets = {row.source: row.target for row in mixing.source_targets(sizes).collect()}
    # Sizes of 200 by weights 1, 2 and 3; nothing reaches three times what it has but "a".
    assert np.allclose([targets["a"], targets["b"], targets[None]], [3, 197 * 2 / 5, 197 * 3 / 5])
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', 1 + id % 9)").alias("text"),
                                    F.expr("if(id % 3 = 0, 'x', 'y')").alias("source"))
    totals = mixing.with_copies(many).groupBy("target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"))
    assert all(abs(row.taken / row.target - 1) < 0.01 for row in totals.collect())
    copies = {row.doc_id: row.copies for row in mixing.with_copies(docs).collect()}
    mixed = Counter(row.doc_id for row in mixing.mix(docs).collect())
    assert all(mixed[i] == copies[i] * (2 if i == 4 else 1) for i in copies)
    assert mixing.mix(docs).columns == docs.columns and mixing.mix(no_docs).count() == 0


def split_groups(rows) -> int:
    places = {}
    for row in rows:
        places.setdefault(row.text_crc32, set()).add(row.shard)
    return sum(len(shards) > 1 for shards in places.values())


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark, docs, no_docs):
    threes = spark.range(600).select(F.col("id").alias("doc_id"), F.expr("cast(id div 3 as string)").alias("text"))
    alone = F.when(F.col("doc_id") < 300, F.col("text")).otherwise(F.concat(F.lit("x"), "doc_id"))
    linked, mixed = (sharding.shard_documents(rows, 7).collect() for rows in (threes, threes.withColumn("text", alone)))
    for rows in (linked, mixed):
        by_shard = {shard: sorted(row.slot for row in rows if row.shard == shard) for shard in range(7)}
        assert {len(slots) for slots in by_shard.values()} == {85, 86}
        assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    # Documents without links make room for the others; where all have links, some must give way.
    assert split_groups(mixed) == 0 and split_groups(linked) < 100
    assert sharding.shard_documents(docs, 40).count() == 17 and sharding.shard_documents(no_docs, 4).count() == 0


def test_small_groups_stay_together_beside_one_that_fills_many_shards(spark):
    # A third of all rows are equal, a fifth are in groups of 4.
    text = F.expr("case when id < 2000 then 'same' when id < 3200 then concat('g', id div 4) else concat('x', id) end")
    rows = sharding.shard_documents(spark.range(6000).select(F.col("id").alias("doc_id"), text.alias("text")), 40).collect()
    assert {sum(row.shard == shard for row in rows) for shard in range(40)} == {150}
    assert split_groups(rows) == 1
    assert len({row.shard for row in rows if row.doc_id < 2000}) == 14


def test_line_quality_learns_the_labels(spark, docs):
    good = [(i, f"plain words of a line {i}\nand another calm line") for i in range(40)]
    bad = [(i, f"$$$ buy ### now {i} %%%\n&&& cheap *** stuff") for i in range(40, 80)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80) if i % 2], "doc_id long, quality int")
    field = line_quality.train(rows, labels)
    scores = dict(map(tuple, rows.select("doc_id", line_quality.quality_score(F.col("text"), field)).collect()))
    assert min(scores[i] for i in range(0, 40, 2)) > 0.9 and max(scores[i] for i in range(40, 80, 2)) < 0.1
    odd = [row[0] for row in docs.select(line_quality.quality_score(F.col("text"), field)).collect()]
    assert all(0 <= score <= 1 for score in odd) and odd.count(line_quality.EMPTY_SCORE) >= 3


def test_line_quality_learns_from_the_end_of_long_documents():
    calm, loud = "plain words of a line\n", "$$$ buy ### now %%%\n"
    rows = [(calm * 5, 1), (calm * 200 + loud * 600, 0)] * 10
    field = line_quality.fit([(line_quality.line_features(text)[0], label) for text, label in rows])
    good, _ = field.marginals(line_quality.line_features(calm * 3 + loud * 3)[0], np.array([3, 3]))
    assert good[:3].min() > 0.5 and good[3:].max() < 0.1


def test_field_probabilities_equal_a_sum_over_all_labellings():
    dealt = np.random.default_rng(5)
    field = line_quality.Field(dealt.normal(size=3), dealt.normal(size=(2, 2)))
    lines = dealt.normal(size=(4, 3))
    total, good = 0.0, np.zeros(4)
    for number in range(16):
        labels = [number >> i & 1 for i in range(4)]
        weight = np.exp(sum(lines[i] @ field.weights for i in range(4) if labels[i])
                        + sum(field.steps[a, b] for a, b in zip(labels, labels[1:])))
        total, good = total + weight, good + weight * np.array(labels)
    assert np.allclose(field.marginals(lines, np.array([4]))[0], good / total)


def test_page_text_without_an_article_element():
    menu = "<ul>" + "".join(f"<li><a href='/{i}'>Item {i}</a></li>" for i in range(6)) + "</ul>"
    page = (f"<html><body>{menu}<div><h2>Title of the piece</h2><p>{'Long text &amp; more. ' * 8}<p>Second part, "
            f"{'also long. ' * 9}</div><div class='comments'><p>{'I disagree. ' * 20}</div>{menu}</body>")
    text = html_text.main_text(page)
    assert text.startswith("Title of the piece\nLong text & more.") and text.endswith("also long.")
    assert html_text.main_text("<article><p>a\n b<br>c</p><nav>x</nav>d</article>e") == "a b c\nd"
    assert html_text.main_text(None) == html_text.main_text("<p") [2:] == ""


def test_page_text_beside_article_elements_that_are_only_teasers():
    story = "".join(f"<p>Part {i} of the story. {'It goes on and on. ' * 12}</p>" for i in range(5))
    teasers = "".join(f"<article><h3><a href='/{i}'>Piece {i}</a></h3></article>" for i in range(4))
    text = html_text.main_text(f"<body><div>{story}<p>The end.</p></div>{teasers}</body>")
    assert text.startswith("Part 0 of the story.") and text.endswith("\nThe end.") and text.count("\n") == 5
    # Beside an article that holds the text, a short line outside it is none.
    assert html_text.main_text(f"<p>{'Our shop is open. ' * 5}</p><article>{story}<p>The end.</p></article>") == text


def test_page_text_keeps_short_lines_and_links_of_the_text():
    assert html_text.main_text("<body><div><h2>Haiku</h2><p>An old pond<p>a frog leaps in<p>a splash</div>") == (
        "Haiku\nAn old pond\na frog leaps in\na splash")
    menu = "<ul>" + "".join(f"<li><a href='/{i}'>Item {i}</a></li>" for i in range(6)) + "</ul>"
    long = "A long line of the text. " * 6
    page = f"<body>{menu}<h1>Title</h1><p>{long}<p><a href='/'>The source</a><p>{long}<p>Bye.<p><a href='/'>More</a>{menu}"
    assert html_text.main_text(page).split("\n") == ["Title", long.strip(), "The source", long.strip(), "Bye."]


PARAGRAPHS = [prose(seed, 30) for seed in (21, 22, 23)]
TEXT = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
MENU = "<nav><a href=/>Home</a><a href=/news>News</a></nav>"


@pytest.mark.parametrize("page", [
    f"<body>{MENU}<div class='content-sidebar-wrap'><article>{TEXT}</article><div class=sidebar>Ten more</div></div>",
    f"<body>{MENU}<div class='sidebar-right'><main>{TEXT}</main></div>",
    f"<body>{MENU}<article class='post comments-open'>{TEXT}</article><div id=comments><p>{prose(24, 200)}</p></div>",
    f"<body><form action=/page><div>{MENU}{TEXT}<div class=site-footer>All rights</div></div></form>",
    f"<body><article><p>{PARAGRAPHS[0]}</p><section class=related-work><p>{PARAGRAPHS[1]}</p></section>"
    f"<p class='social-history'>{PARAGRAPHS[2]}</p></article>",
    f"<body><article><p data-x=it's>{PARAGRAPHS[0]}</p><p>{PARAGRAPHS[1]}</p><p data-x=it's>{PARAGRAPHS[2]}</p></article>",
    f"<body><article title='a hidden gem'>{TEXT}<p hidden>Not shown</p></article>",
    f"<body><article>{TEXT.replace(' ', ' <span class=share>Share</span> ', 1)}</article>",
])
def test_page_text_under_common_layouts(page):
    assert html_text.main_text(page) == "\n".join(PARAGRAPHS)


def test_a_short_article_is_not_replaced_by_a_longer_aside():
    for aside in ("<footer>", "<div class=footer>", "<div class='comment-list'>", "<div class=sidebar>"):
        assert html_text.main_text(f"<body><article><p>Short.</p></article>{aside}<p>{prose(25, 60)}</p>") == "Short."


@pytest.mark.parametrize("broken", ["<a ", "<script ", "<!x ", "<a b=\"", "<a b='x ", "</p ", "<div>", "<form>", "</b>", "<"])
def test_broken_markup_is_read_in_proportional_time(broken):
    started = time.process_time()
    html_text.main_text(f"<article>{TEXT}</article>" + broken * (1_000_000 // len(broken)))
    assert time.process_time() - started < 10


def test_archives_round_trip_and_report_damage(spark, tmp_path):
    page = "<p>" + "text " * 300
    pages = spark.createDataFrame([(1, "http://a/ b", page), (2, None, page), (3, "u", None), (4, "u", "small")],
                                  "page_id long, url string, html string")
    folder = str(tmp_path)
    rows = {row.page_id: row for row in warc.archive_round_trip(pages, folder).collect()}
    assert [(rows[i].record_type, rows[i].refers_to, rows[i].payload_bytes) for i in (1, 2, 3, 4)] == [
        ("revisit", 2, len(page)), ("response", None, len(page)), ("response", None, 0), ("response", None, 5)]
    assert rows[1].payload_digest == rows[2].payload_digest == hashlib.sha1(page.encode()).hexdigest()
    archive = tmp_path / rows[2].archive
    assert archive.read_bytes()[:4] == bytes.fromhex("5d2a4d18")  # the dictionary's skippable frame
    (tmp_path / "cut.warc.zst").write_bytes(archive.read_bytes()[:-9])  # deliberately cut off
    assert [row.problem for row in warc.read_archives(spark, folder, ["cut.warc.zst"]).collect()][-1]


def test_token_totals_follow_changes_once(spark, tmp_path):
    folder = str(tmp_path / "totals")
    schema = "source string, lang string, tokenizer string, kind string, tokens long, old_tokens long"
    first = [("a", "en", "v1", "insert", 10, None), ("a", "en", "v1", "insert", 5, None), (None, None, "v1", "insert", 1, None)]
    second = [("a", "en", "v1", "delete", 5, None), ("a", "en", "v1", "revise", 12, 10), (None, None, "v1", "delete", 1, None)]
    for name, rows in (("one", first), ("two", second), ("two", second)):
        token_totals.commit(spark.createDataFrame(rows, schema), folder, name)
    assert [tuple(row) for row in token_totals.totals(spark, folder).collect()] == [("a", "en", "v1", 1, 12)]
