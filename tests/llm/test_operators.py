"""Each corpus operator against a plain computation, on rows made up here."""

from __future__ import annotations

import os
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from vitrine.llm import (byte_bpe, licenses, near_copies, nearest, packing, ppm,
                         quality, resampling, token_counts)
from vitrine.llm.text import lower_words

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")
ODD_TEXTS = [None, "", " ", "one", "a  b", "\n\n x \t", "x" * 5000, "the cat sat " * 3000,
             "日本 語 é", "It's  <|endoftext|> 12 345", "same text here", "same text here"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts under ids from 0, with columns whose names the operators use inside."""
    rows = [(i, text, "en", i, i) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, ids int, component int")


def test_token_counts_equal_the_library(docs):
    encoder = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for row in token_counts.count_tokens(docs, PIECES).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(encoder.encode(text)))
        assert row.over_limit == (row.n_tokens > 4096)


def test_joined_halves_equal_one_encoding():
    with open(RANKS, "rb") as file:
        encoder = byte_bpe.TreeEncoder(byte_bpe.parse_ranks(file.read()))
    rng = random.Random(1)
    signs = ["a", " ", "  ", "\n", "'", "r", "e", "s", "é", "1", "!", " x", "\t", "日"]
    for leaf in (3, 16):
        encoder.leaf = leaf
        for _ in range(2000):
            text = "".join(rng.choices(signs, k=rng.randint(0, 40)))
            ids = encoder.encode(text)
            assert ids == byte_bpe.pack_ids(encoder.bpe.encode_ordinary(text))
            assert encoder.decode(np.frombuffer(ids, "<u4")) == text.encode()


def test_packing_places_every_token_once(docs):
    rows = packing.pack(packing.token_pieces(docs, packing.tokenizer_path())).collect()
    encoder = packing.Tokenizer.from_file(packing.tokenizer_path())
    for doc_id, text in enumerate(ODD_TEXTS):
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert [r.start for r in own] == list(np.cumsum([0, *[r.length for r in own][:-1]]))
        wanted = encoder.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert b"".join(bytes(r.ids) for r in own) == byte_bpe.pack_ids(wanted)
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == list(np.cumsum([0, *[r.length for r in own][:-1]]))
        assert own[-1].offset + own[-1].length <= packing.SEQUENCE


def test_patterns_waste_little():
    demand = np.random.default_rng(0).integers(0, 300, 128)
    patterns = packing.cutting_patterns(demand)
    assert (sum(times * pattern for pattern, times in patterns) == demand).all()
    least = (demand * np.arange(1, 129)).sum() / 128
    assert all((pattern * np.arange(1, 129)).sum() <= 128 for pattern, _ in patterns)
    assert sum(times for _, times in patterns) <= 1.3 * least


def test_quality_measures_and_cutoffs():
    assert quality.measure_text("a b c a b c\n#x y\n\n#x y") == (10, 12, 2, 1, 6, 3, 0)
    assert quality.lower_tail(10, 10, 0.3) == 1
    assert quality.lower_tail(3, 1, 0.5) == pytest.approx(0.5)
    good, bad = np.zeros(11, int), np.zeros(11, int)
    good[0], bad[8] = 5000, 100
    assert quality.choose_cutoff(good, bad, 0.01, 0.01) == 7
    good[0] = 20  # too few to promise anything
    assert quality.choose_cutoff(good, bad, 0.01, 0.01) == 10


def test_small_languages_share_their_cutoffs(spark):
    assert quality.large_enough([2000, 500, 400], 0.02, 0.05) == 1
    clean, symbols = (100, 500, 0, 0, 0, 10, 0), (100, 500, 100, 0, 0, 10, 0)
    rows = [(i, ("en", "fr", "de", "es")[i % 4 if i < 2000 else 0], *clean) for i in range(4000)]
    rows += [(4000 + i, "fr", *symbols) for i in range(50)]
    measured = spark.createDataFrame(rows, "doc_id long, lang string, " + ", ".join(
        f"{name} long" for name in quality.MEASURES))
    labels = measured.selectExpr("doc_id", "int(doc_id < 4000) AS quality")
    judged = quality.judge(measured, quality.fit_cutoffs(measured, labels))
    assert {r.doc_id for r in judged.where("NOT kept").collect()} == set(range(4000, 4050))


def test_byte_model_is_a_distribution_and_learns(spark):
    text = "the cat and the other cat sat on that mat "
    rows = [(i, text * 20, True) for i in range(5)] + [(9, "the hat", False), (10, "zqx xqz", False)]
    rows = ppm.score(spark.createDataFrame(rows, "doc_id long, text string, learns boolean"))
    found = {r.doc_id: r for r in rows.collect()}
    assert found[9].score > found[10].score
    assert (found[9].n_tokens, found[9].n_known, found[0].train_tokens) == (3, 2, 5 * 201)
    keys = ppm.key(0, np.array([32, 97], np.uint64))
    grams = ppm.ByteModel.of(keys, np.array([3, 3]))
    assert grams.log10(np.array([97, 32], np.uint64)).sum() == pytest.approx(2 * np.log10(3 / 8))


def test_chances_of_all_bytes_add_up_to_one():
    recent = ppm.grams_of(["the cat and the other cat", "that hat"])
    model = ppm.ByteModel.of(np.concatenate([ppm.key(k, recent) for k in range(ppm.ORDER + 1)]),
                             np.ones((ppm.ORDER + 1) * len(recent)))
    for context in (b"he cat", b"zzz ca", b"zzzzzz"):
        after = np.arange(256, dtype=np.uint64) | np.uint64(int.from_bytes(context) << 8)
        assert (10 ** model.log10(after)).sum() == pytest.approx(1, abs=1e-5)


def test_order_of_known_words_counts(spark):
    text = "a small boat sails over the quiet lake while two old men wait at the pier"
    shuffled = " ".join(random.Random(0).sample(text.split(), len(text.split())))
    rows = [(i, text, True) for i in range(9)] + [(10, text, False), (11, shuffled, False)]
    found = {r.doc_id: r for r in ppm.score(spark.createDataFrame(
        rows, "doc_id long, text string, learns boolean")).collect()}
    assert found[10].n_known == found[11].n_known
    assert found[10].score > found[11].score + 5


def test_rare_contexts_count_in_a_large_corpus(spark):
    filler = "the cat sat on that mat " * 21_000
    rows = [(i, filler, True) for i in range(10)] + [
        (10, "qzxwvk", True), (11, "qzxwvkj", False), (12, "kvwxzqj", False)]
    found = {r.doc_id: r for r in ppm.score(spark.createDataFrame(
        rows, "doc_id long, text string, learns boolean")).collect()}
    assert found[11].score > found[12].score + 2


def test_joined_words_score_like_those_in_the_table(spark, monkeypatch):
    rows = [(i, f"a b a w{i % 7} w{i % 7} new{i} a", i % 3 > 0) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learns boolean")
    scores = lambda: {r.doc_id: r for r in ppm.score(docs).collect()}
    whole = scores()
    monkeypatch.setattr(ppm, "FREQUENT", 2)
    for doc_id, row in scores().items():
        assert (row.n_tokens, row.n_known) == (8, 7 + rows[doc_id][2])
        assert row.base_score == pytest.approx(whole[doc_id].base_score)
        assert row.score == pytest.approx(whole[doc_id].score)


def test_scores_are_finite_if_no_text_learns(spark):
    docs = spark.createDataFrame([(1, "a b", False)], "doc_id long, text string, learns boolean")
    row, = ppm.score(docs).collect()
    assert (row.n_known, row.train_tokens) == (0, 0) and np.isfinite(row.score)


def test_earlier_uses_weigh_in_byte_by_byte():
    texts = ["abcabcabcabc" * 9, "", "abcabcabcabc", "xyz", "abcabcabcabc"]
    table = pa.table({"text": texts, "learns": [True, False, True, False, True]})
    found, learns, number = ppm.marked_grams(table)
    grams, n, _ = ppm.dealt_grams(found, learns, 7)
    counts = Counter(found[learns > 0].tolist())
    assert sorted(grams) == sorted(set(found.tolist())) and n.tolist() == [counts[g] for g in grams.tolist()]
    chances = np.linspace(0.1, 0.9, len(grams)).astype(np.float32)
    chance = dict(zip(grams.tolist(), chances.tolist(), strict=True))
    contexts = np.unique(grams >> ppm.BYTE, return_inverse=True)[1]
    scores = ppm.adapted(ppm.Finder(grams)(found), number, contexts, chances, len(texts))
    for text, score in zip(texts, scores, strict=True):
        seen, want = Counter(), 0.0
        for gram in ppm.byte_grams(text).tolist():
            want += np.log10((seen[gram] + ppm.HISTORY * chance[gram])
                             / (seen["before", gram >> 8] + ppm.HISTORY))
            seen.update([gram, ("before", gram >> 8)])
        assert score == pytest.approx(want)


def test_each_gram_of_a_piece_is_looked_up_once():
    texts = [f"abcabcabc {i % 9} abcabcabc" * (i % 3) for i in range(2 * ppm.PIECE_TEXTS + 5)]
    table = pa.table({"text": texts, "learns": [True] * len(texts)})
    grams = np.unique(ppm.marked_grams(table)[0])
    finder, pieces = ppm.Finder(grams), list(ppm.in_pieces(table))
    assert sum(map(len, pieces)) == len(texts) and max(map(len, pieces)) <= ppm.PIECE_TEXTS
    for few in pieces:
        lookups = []
        place, text = ppm.places(few, lambda wanted: lookups.append(wanted) or finder(wanted))
        found, _, number = ppm.marked_grams(few)
        assert np.concatenate(lookups).tolist() == np.unique(found).tolist()
        assert Counter(zip(grams[place].tolist(), text.tolist())) == Counter(
            zip(found.tolist(), number.tolist()))


def test_words_of_many_texts_are_scored_together():
    texts = ["  The cat\x0bthe\u00a0cat CAT\n", "", " \t", "\u00c9t\u00e9 new\x1fword the new new\x1fword",
             "cat"]
    table, values = [b"the", b"cat"], np.array([[1.0, 0.5], [1.0, 0.25]])
    n, total, rare, times = ppm.word_scores(pa.array(texts), pa.array(table), values)
    for i, text in enumerate(texts):
        words = lower_words(text)
        assert n[i] == len(words)
        assert total[i].tolist() == [sum(values[table.index(w), k] for w in words if w in table)
                                     for k in (0, 1)]
        assert dict(zip(rare[i].as_py(), times[i].as_py(), strict=True)) == Counter(
            w for w in words if w not in table)


def test_numbers_are_found_where_hashes_meet():
    table = np.random.default_rng(1).permutation(1 << 16).astype(np.uint64) << np.uint64(40)
    wanted = np.random.default_rng(2).permutation(table)
    assert (table[ppm.Finder(table)(wanted)] == wanted).all()
    assert len(ppm.Finder(table[:0])(table[:0])) == 0
    assert (ppm.restore(ppm.shrink(table), len(table)) == table).all()


@pytest.mark.parametrize("length", [2, 5])
def test_near_copies_equal_brute_force(spark, length):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.randint(3, 90))]
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"v{rng.randrange(50)}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_copies.near_copies(docs, length).collect()}
    assert found == plain_groups(texts, length)


def plain_groups(texts, length):
    """The smallest text that each one reaches, from all pairs."""
    sets = [set(near_copies.shingles(text, length).tolist()) for text in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return dict(enumerate(group))


def test_links_that_the_leader_does_not_show(spark, monkeypatch):
    """Texts of one template meet in one band, and its leader is similar to few of them."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(100)]
    texts = []
    for _ in range(25):
        edited = [rng.choice("xyz") + word if rng.random() < 0.07 else word for word in base]
        for _ in range(4):
            copy = list(edited)
            copy[rng.randrange(100)] = "v"
            texts.append(" ".join(copy))
    monkeypatch.setattr(near_copies, "BLOCK", 20)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    band = docs.selectExpr("1 AS band", "2L AS key", "doc_id AS x", "100 AS nx", "0L AS y", "100 AS ny")
    shown = near_copies.confirm(near_copies.pairs_of(band), docs, 2)
    near_copies.checkpoint_root(spark)
    more = near_copies.remaining_links(band, near_copies.connected_components(shown), docs, 2)
    named = near_copies.connected_components(shown.union(more)).collect()
    found = dict(enumerate(range(100))) | {row.node: row.component for row in named}
    assert found == plain_groups(texts, 2)
    assert 1 < len(set(found.values())) < 100 - shown.count()


def test_edited_texts_are_no_copies_in_a_corpus(spark):
    words = [f"w{i}" for i in range(200)]
    edited = [f"v{i}" if i % 25 == 12 else word for i, word in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(words))],
                                 "doc_id long, text string")
    assert {r.doc_id for r in near_copies.keep_one_of_each(spark, docs, "").collect()} == {1, 2}
    assert near_copies.near_copies(docs, 2).where("kept").count() == 1


def test_licences_in_comments_and_lines():
    text = "x y\nReleased under the MIT License.\n# Licensed under the Apache\n#  License, Version 2.0."
    assert [r[0] for r in licenses.match_rules(list(licenses.known_sentences(text)))] == [
        "MIT", "Apache-2.0"]
    assert not list(licenses.known_sentences("he was released under the mit license"))


@pytest.mark.parametrize("text, wanted", [
    ("This project is licensed under the MIT License", ["MIT"]),
    ("Copyright 2024 X, licensed under the Apache License, Version 2.0", ["Apache-2.0"]),
    ("GNU General Public License v3.0", ["GPL-3.0"]),
    ("// SPDX-License-Identifier: Apache-2.0 OR MIT\nint x;", ["Apache-2.0", "MIT"]),
    ("/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */", ["GPL-2.0"]),
    ("MIT License\n\nReleased under the MIT License.", ["MIT"]),
    ("This project is not licensed under the MIT License", []),
    ("The MIT License is short.", []),
    ("  This library is free software; you can redistribute it and/or\n modify it under the terms of the GNU"
     " Lesser General Public\n License as published by the Free Software Foundation; either\n version 2.1 of the"
     " License, or (at your option) any later version.", ["LGPL-2.1-or-later"]),
    ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU"
     " Affero General Public License as published\n# by the Free Software Foundation, either version 3 of the"
     " License, or\n# (at your option) any later version.", ["AGPL-3-or-later"]),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided"
     " that the following conditions are met:\n3. Neither the name of the University nor the names of its"
     " contributors may be used to endorse or promote products derived from this software without specific"
     " prior written permission.", ["BSD-3-Clause"]),
    ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright", ["GPL-3"]),
    ("  Apache License\n  Version 2.0, January 2004\n  http", ["Apache-2.0"]),
    ("Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications,"
     " and to alter it and redistribute it\nfreely, subject to the following restrictions:", ["Zlib"]),
    ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public"
     " License v2.0", ["EPL-2.0"]),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
])
def test_usual_licence_notices(text, wanted):
    found = licenses.match_rules(list(licenses.known_sentences(text)))
    assert [r[0] for r in found] == wanted


def test_nearest_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.integers(-9, 9, 6) / 8]) for i in range(300)]
    odd = [(300, None), (301, [None] * 6), (302, [float("nan")] * 6), (303, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = [tuple(r) for r in nearest.nearest(table, "vec_id % 50 = 0", 5).collect()]
    whole = [(i, np.floor(256 * np.array(v))) for i, v in [*rows, odd[3]]]
    wanted = []
    for i, query in whole[:-1:50]:
        best = sorted((-int(query @ v), j) for j, v in whole if j != i)[:5]
        wanted += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(best)]
    assert sorted(found) == wanted


def test_repeated_vectors_count_once(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [1.0, 0.0])] * 50 + [(i, [-1.0, i / 8]) for i in range(2, 9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest(table, "vec_id = 0", 5).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]


def test_kth_highest_and_weights(spark):
    values = [float(x) for x in np.random.default_rng(1).normal(size=500)] + [2.0] * 50
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 40, 550):
        assert resampling.kth_highest(table, k) == sorted(values, reverse=True)[k - 1]
    assert len(resampling.buckets("a b a")) == 5


def test_few_telling_words_decide_in_long_texts(spark):
    """Held-out documents: a few rare words make a text of 400 words unwanted."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(3000):
        words = [f"w{int(rng.paretovariate(0.7)) % 5000}" for _ in range(400)]
        toxic = int(i % 8 == 0)
        for at in rng.sample(range(400), 3 * toxic):
            words[at] = rng.choice(["foul", "vile", "nasty"])
        rows.append((i, " ".join(words)))
        if i % 2 == 0:
            labels.append((i, 1, toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    selector, weighed = resampling.fit_selector(
        docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    kept = {r.doc_id for r in weighed.where(weighed.noisy >= selector.threshold).collect()}
    unseen = range(1, 3000, 2)
    assert sum(i in kept for i in unseen) > 0.99 * len(unseen)
    foul = range(0, 3000, 8)
    assert sum(i in kept for i in foul) < 0.05 * len(foul)


def test_pipeline_runs_on_odd_tables(spark, root):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, f"{root}/odd")
    assert packed.count() > 0 and packed.where("length <= 0 OR ids IS NULL").count() == 0


@pytest.fixture
def tables(spark, tmp_path):
    """Made-up documents with columns that stages use inside, and a folder with their labels."""
    rows = [(i, f"the plain text number {i} tells of w{i} and x{i} by the sea " * 3 if i % 5 else "$$ ## " * 40)
            for i in range(4000)] + [(5000, None), (5001, ""), (5002, "short text"), (1, "a repeated id")]
    docs = spark.createDataFrame([(*row, "en", 7, 0.5, True) for row in rows],
                                 "doc_id long, text string, lang string, n_words int, noisy double, kept boolean")
    (docs.where("doc_id < 4000").selectExpr("doc_id", "int(doc_id % 5 > 0) AS quality", "0 AS toxic")
     .write.parquet(f"{tmp_path}/labels.parquet"))
    return docs, str(tmp_path)
