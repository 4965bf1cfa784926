"""Corpus operators against direct computations over small rows.

All texts, credentials, numbers and labels are made up for the tests. Each set of rows
has null and empty texts, repeated rows, a null id and columns with clashing names.
"""

from __future__ import annotations

import functools
import math
import os
import random
import re
import struct
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import (
    boosting,
    bpe,
    credentials,
    frames,
    katz,
    line_dedup,
    near_duplicates,
    phrase_index,
    pseudonyms,
    quality_classifier,
    quality_rules,
    token_counts,
)

SCHEMA = "doc_id long, text string, row_key string, value string, training boolean"


def words(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeiklmnorstu", k=draw.randint(2, 7))) for _ in range(count))


def rows(spark, texts):
    odd = [(900, None), (901, ""), (902, "same text here"), (902, "same text here"), (None, "no id"), (903, words(3, 30_000))]
    return spark.createDataFrame([(key, text, "x", "y", True) for key, text in [*texts, *odd]], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoding_equals_the_library_and_returns(spark, tokenizer_path):
    texts = [(1, "a<|endoftext|> b\n\nc\n d  e  f 　g\t h's don't  \n x"), (2, " "), (3, "\n"), (4, "a  b    c\u0085 d"),
             (5, "x" * 5000), (6, "\U0001f600 日本 語\n語 \x1c\x1d a"), (7, "a\r\n b \r\n\r\nc    z")]
    documents = rows(spark, texts)
    library = Tokenizer.from_file(tokenizer_path)
    given = {(r.doc_id): r.text or "" for r in documents.collect()}
    found = bpe.decode(bpe.encode(documents, tokenizer_path), tokenizer_path).collect()
    assert len(found) == documents.count()
    for row in found:
        ids = library.encode(given[row.doc_id], add_special_tokens=False).ids
        assert (bytes(row.ids), row.text) == (struct.pack(f"<{len(ids)}I", *ids), given[row.doc_id])
    counts = token_counts.count_tokens(documents, tokenizer_path).collect()
    assert sorted((str(r.doc_id), r.n_tokens) for r in counts) == sorted((str(r.doc_id), r.n_tokens) for r in found)


def test_phrases_exact_and_near(spark):
    phrase = words(1, 20)
    parts = phrase.split()
    near = " ".join([*parts[:6], "extra", *parts[6:]])
    documents = rows(spark, [(1, f"x {phrase} y"), (2, near), (3, "q " * 5 + "two Words! q"), (4, " ".join(parts[:12])), (5, phrase + " " + phrase)])
    items = spark.createDataFrame([(7, phrase), (8, "two words"), (9, None), (10, "--"), (None, "no id")], "item_id long, text string")
    matches = phrase_index.search(phrase_index.build_index(documents), items)
    found = {r.doc_id: r for r in phrase_index.contamination(matches).where("doc_id < 900").collect()}
    assert [found[k].n_hit for k in (1, 2, 3, 4, 5)] == [20, 14, 2, 0, 40]
    assert [found[k].n_near_items for k in (1, 2, 3, 4, 5)] == [1, 1, 1, 0, 1]
    kept = phrase_index.drop_contaminated(documents, items)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {4, 900, 901, 902, 903}


def test_repeated_passages_go_from_later_documents(spark):
    a, b = words(5, 60), words(6, 30) + "\n" + words(7, 30)
    texts = [(1, f"one\n{a}\n\n{b}\nend"), (2, f"{b}\nmiddle\n{a}\n{a}"), (3, f"{words(6, 30)}\nother"), (4, a), (5, "one\nend")]
    documents = rows(spark, texts)
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(documents).where("doc_id < 900").collect()}
    assert {key: row.text for key, row in found.items() if key < 6} == {
        1: texts[0][1], 2: "middle", 3: texts[2][1], 4: "", 5: "one\nend"}
    assert line_dedup.drop_repeated_lines(documents).count() == documents.count()


def test_frequent_short_lines_are_not_paired_one_by_one():
    header, brace = list(range(1, 6)), 9
    documents = [header + [line for k in range(1500) for line in (brace, own + k)] for own in (10_000, 20_000)]
    tracemalloc.start()
    try:
        blocks = line_dedup.common_blocks(*documents, [10] * 5 + [1] * 3000, 50)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert blocks == [(0, 5)] and peak < 20e6


def test_near_copies_share_a_class(spark):
    base = words(8, 200).split()
    copies = [(key, " ".join([*base[:key * 3], "new", *base[key * 3 + 1:]])) for key in range(1, 40)]
    documents = rows(spark, [*copies, (50, words(9, 200)), (51, " ".join(base[:100]) + words(10, 100)), (52, "Same text, here!")])
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents).collect()}
    assert {found[key] for key, _ in copies} == {1}
    assert (found[50], found[51], found[902], found[901]) == (50, 51, 52, 900)
    kept = near_duplicates.drop_near_duplicates(documents)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 50, 51, 52, 900, 903]


def test_close_pairs_in_a_family_of_similar_pages_are_found(spark):
    draw = random.Random(12)
    vocabulary = words(13, 60).split()
    frame, pages = draw.choices(vocabulary, k=330), []
    for key in range(1500):
        pages.append((key, " ".join([*frame, *draw.choices(vocabulary, k=72)])))
    for key in range(60):
        copied = pages[key][1].split()[:-38]
        pages.append((5000 + key, " ".join([*copied, *draw.choices(vocabulary, k=38)])))
    documents = spark.createDataFrame(pages, "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents).collect()}
    assert np.mean([found[5000 + key] == key for key in range(60)]) >= 0.95
    assert sum(found[key] == key for key in range(1500)) == 1500


def test_only_the_rarest_shared_shingles_of_similar_pages_are_compared(spark, monkeypatch):
    draw, frame = random.Random(14), words(14, 150).split()
    pages = {}
    for key in range(200):
        page = [*frame, *draw.choices(frame, k=20)]
        for _ in range(key % 12):
            page[draw.randrange(150)] = f"own{draw.randrange(60)}"
        pages[b"%d" % key] = " ".join(page)
    held = spark.createDataFrame([*pages.items()], "content binary, text string")
    rarity = near_duplicates.Rarity(np.zeros(0, np.uint64), np.zeros(0, np.float32), 1.0)
    weights = {key: Counter(zip(*(text.split()[k:] for k in range(5)))) for key, text in pages.items()}
    texts = Counter(shingle for own in weights.values() for shingle in own)

    def found():
        rows = near_duplicates.rarest_shingles(held, rarity, 0.8).collect()
        return sorted((bytes(r.content), r.shingle, round(r.whole, 3), round(r.after, 1)) for r in rows)

    listed = found()
    # a text can lack no shared shingle that begins in the rarest fifth of its weight
    least = sum(sum(own.values()) * 0.2 > sum(n for s, n in own.items() if texts[s] == 1) for own in weights.values())
    assert least <= len(listed) < 0.3 * sum(map(len, weights.values()))
    monkeypatch.setattr(near_duplicates, "LISTED", 40)
    assert found() == listed


def test_stages_keep_all_columns_whatever_their_names(spark, tmp_path):
    import corpus_pipeline

    texts = [(k, words(k, 120) if k % 3 else " ".join(w + "###" for w in words(k, 120).split())) for k in range(60)]
    documents = rows(spark, texts)
    for name in ("score", "blocks", "n_dropped", "n", "root", "shingle", "band", "content"):
        documents = documents.withColumn(name, F.lit(name))
    folder = str(tmp_path)
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(50)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(words(1, 120).split()[:40])), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = frames.store(stage(spark, kept, folder), "stage")
        assert kept.columns == documents.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 1 not in ids and len(ids & {k for k in range(60) if k % 3}) >= 30 and not ids & {k for k in range(60) if k % 3 == 0}
    whole = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in whole.collect()} == ids and "ids" in whole.columns


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 130)]
    groups = frames.components(spark.createDataFrame(links, "a long, b long")).groupBy("root").count()
    assert sorted(r["count"] for r in groups.collect()) == [30, 31]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_language_model_equals_direct_counts(spark, order):
    draw = random.Random(4)
    texts = [(k, " ".join(draw.choices(["A", "b", "c", "d", f"rare{k % 9}"], k=30)), k % 5 > 0) for k in range(60)]
    texts += [(100, "unseen b unseen", False), (101, "", False), (102, None, True), (102, None, True), (None, "b A", True)]
    tokens = {key: [*(text or "").lower().split(), None] for key, text, _ in texts}

    def sequences(text, longest):
        """Each word after up to ``longest`` - 1 others; an end mark stands before the first."""
        marked = [None, *text]
        return [tuple(marked[max(0, at - longest + 1) : at + 1]) for at in range(1, len(marked))]

    counts = [Counter(own for key, _, training in texts if training for own in sequences(tokens[key], length) if len(own) == length)
              for length in range(1, order + 1)]
    total = sum(counts[0].values())
    kept = {}
    for level in counts:
        times = Counter(level.values())
        share = katz.discounts(np.array([times[r] for r in range(1, 7)]))
        for own, n in level.items():
            context = counts[len(own) - 2][own[:-1]] if len(own) > 1 else total
            kept[own] = (n - katz.LOSS if n > katz.RELIABLE else n * share[n]) / context
    unknown = 1 - sum(kept[word] for word in counts[0])
    followers = {}
    for own in kept:
        followers.setdefault(own[:-1], []).append(own)

    @functools.cache
    def chance(own):
        if own in kept:
            return kept[own]
        if len(own) == 1:
            return unknown
        seen = followers.get(own[:-1], [])
        weight = (1 - sum(map(kept.get, seen))) / (1 - sum(chance(each[1:]) for each in seen)) if seen else 1
        return weight * chance(own[1:])

    for context in followers:
        assert sum(chance((*context, *word)) for word in [*counts[0], ("unseen",)]) == pytest.approx(1)
    documents = spark.createDataFrame(texts, "doc_id long, text string, training boolean")
    found = katz.score(documents, order).collect()
    assert sorted(str(row.doc_id) for row in found) == sorted(str(key) for key, _, _ in texts)
    for row in found:
        own = tokens[row.doc_id]
        assert row.score == pytest.approx(sum(math.log10(chance(each)) for each in sequences(own, order)))
        plain = [math.log10((counts[0][word,] + 0.1) / (total + 0.1 * (len(counts[0]) + 1))) for word in own]
        assert row.base_score == pytest.approx(sum(plain))
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum((w,) in counts[0] for w in own), total)


def test_credentials_and_their_owners(spark):
    shared, own = "Ab3dEf6hIj9lMn2pQr5tUv8x", "Zz9yXx8wVv7uTt6sRr5qPp4o"
    texts = [(k, f"é key {shared} secret = abc{k}xyz", f"r{k}", f"o{k}") for k in range(5)] + [(9, f"{own} AKIA{'A1' * 9} token: abc", "r", "o"), (10, None, None, None)]
    found = {r.doc_id: r for r in credentials.scan(spark.createDataFrame(texts, "doc_id long, text string, repository string, owner string")).collect()}
    assert found[0].spans == "assign:31:47" and found[0].n_assign == 1
    assert found[9].spans == "random:0:24,access:25:47" and found[10].spans == ""


def test_pseudonyms_keep_format_and_return(spark):
    key, text = b"key made up for the test", "an.na7@mail.example +1 (988) 555-2485, 4041-8949-7460-8795; 70.12.182.155 on 2024-02-29 or 4041894974608796"
    text = f"123-45-6789, GB82 WEST 1234 5698 7654 32, {text}"
    fresh, counts = pseudonyms.pseudonymise(text, key)
    assert counts == [1, 1, 1, 1, 1, 1, 1] and re.sub(r"\w", "x", fresh.split(", ")[2])[:16] == "xx.xxx@xxxx.xxxx"
    assert fresh.endswith("4041894974608796") and pseudonyms.pseudonymise(fresh, key, undo=True)[0] == text
    for size in (2, 3, 10, 1000):
        drawn = [pseudonyms.permute(k, size, key, "t") for k in range(size)]
        assert sorted(drawn) == list(range(size)) and all(k != v for k, v in enumerate(drawn))
    documents = rows(spark, [(1, text)])
    assert pseudonyms.replace_personal_data(documents, key).count() == documents.count()


@pytest.mark.parametrize("forms", [
    ["+44 20 7946 0958", "+442079460958", "+44 (0)20 7946 0958"], ["4155552671", "+1 415-555-2671", "(415) 555-2671", "+14155552671"],
    ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000"], ["123-45-6789"], ["+49 30 901820"],
])
def test_all_forms_of_a_number_get_one_pseudonym(forms):
    key = b"key made up for the test"
    drawn = [pseudonyms.pseudonymise(f"a {form} 12 b", key)[0] for form in forms]
    assert all(pseudonyms.pseudonymise(text, key, undo=True)[0] == f"a {form} 12 b" for form, text in zip(forms, drawn, strict=True))
    bare = [re.sub(r"\(0\)|[^0-9A-Z]", "", text)[-12:] for text in drawn]
    assert len(set(bare)) == 1 and bare[0] != re.sub("[^0-9A-Z]", "", forms[0] + "12")[-12:]


@pytest.mark.parametrize(("text", "kinds", "kept"), [
    ("90210 310-555-0142", "phone", "90210 "), ("4111111111111111 12/27", "card", " 12/27"),
    ("4111-1111-1111-1111-123", "card", "-123"), ("4111 1111 1111 1111 10.20.30.40", "card ip", " "),
    ("2024-01-05 2024-01-06", "date date", " "), ("12 2024.ann@mail.example", "email", "12 "),
])
def test_values_next_to_other_numbers_are_replaced(text, kinds, kept):
    key = b"key made up for the test"
    fresh, counts = pseudonyms.pseudonymise(text, key)
    assert {k: n for k, n in zip(pseudonyms.KINDS, counts, strict=True) if n} == Counter(kinds.split())
    assert kept in fresh and pseudonyms.pseudonymise(fresh, key, undo=True)[0] == text
    alone = [pseudonyms.pseudonymise(value, key)[0] for value in ("310-555-0142", "4111111111111111")]
    assert "phone" not in kinds or alone[0] in fresh
    assert "card" not in kinds or alone[1] in re.sub("[ -]", "", fresh)


def test_tables_of_numbers_hold_few_cards_by_chance():
    draw = random.Random(2)
    tables = [" ".join(str(draw.randint(10, 999)) for _ in range(60)) for _ in range(100)]
    cards = sum(pseudonyms.pseudonymise(table, b"key made up for the test")[1][1] for table in tables)
    assert cards < 120


def test_quality_models_on_held_out_documents(spark):
    texts = [(k, words(k, 120) if k % 4 else " ".join(w + "###" for w in words(k, 120).split())) for k in range(400)]
    documents = rows(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(300)], "doc_id long, label int")
    model = quality_classifier.train(documents.where("doc_id < 300"), labels)
    found = {r.doc_id: r.score for r in quality_classifier.score(documents, model, ("doc_id",)).collect()}
    assert np.mean([(found[k] >= 0.7) == (k % 4 > 0) for k in range(300, 400)]) > 0.95
    judged = {r.doc_id: r for r in quality_rules.judge(documents, quality_rules.fit(documents, labels)).collect()}
    assert np.mean([judged[k].kept == (k % 4 > 0) for k in range(300, 400)]) > 0.95
    assert judged[901].base_failed and not judged[900].kept


def test_trees_respect_monotone_features():
    draw = np.random.default_rng(1)
    x = draw.random((2000, 2))
    forest = boosting.fit(x, ((x[:, 0] + 0.3 * np.sin(20 * x[:, 0]) > 0.5) ^ (x[:, 1] > 0.9)).astype(int), np.array([1, 0]))
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.5)])
    assert (np.diff(forest.predict(line)) >= -1e-12).all()


def test_empty_tables(spark, tokenizer_path):
    none = spark.createDataFrame([], SCHEMA + ", repository string, owner string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert bpe.encode(none, tokenizer_path).count() == 0
    assert katz.score(none).count() == 0
    assert near_duplicates.drop_near_duplicates(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert phrase_index.drop_contaminated(none, items).count() == 0
    assert credentials.scan(none).count() == 0
    assert quality_classifier.train(none, none.selectExpr("doc_id", "1 label")) is None
