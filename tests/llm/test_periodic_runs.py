"""Runs of repeated words against a search that tries every period at every place."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from vitrine.llm.periodic_runs import MIN_WORDS, PERIODS, collapse, with_runs

DOCS = "doc_id long, text string, key string, runs int"


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // PERIODS + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(MIN_WORDS, PERIODS * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def made_up_text(rng: random.Random) -> str:
    """A random text of few different words with some stretches that repeat."""
    letters = rng.choice(["ab", "abcdef"])
    words = rng.choices(letters, k=rng.randrange(120))
    for _ in range(rng.randrange(3)):
        stretch = rng.choices(letters, k=rng.randrange(1, 25)) * rng.randrange(2, 12)
        at = rng.randrange(len(words) + 1)
        words[at:at] = stretch[:len(stretch) - rng.randrange(4)]
    return " ".join(words)


@pytest.mark.parametrize("seed", [1, 2])
def test_runs_equal_a_plain_search(spark, seed):
    rng = random.Random(seed)
    texts = [made_up_text(rng) for _ in range(600)]
    docs = spark.createDataFrame([(i, text, "", 0) for i, text in enumerate(texts)], DOCS).repartition(3)
    found = {row.doc_id: [tuple(run) for run in row.runs] for row in with_runs(docs).collect()}
    assert found == {i: plain_runs(text.split()) for i, text in enumerate(texts)}
    assert sum(map(len, found.values())) > 300


def test_odd_texts_and_long_runs(spark):
    rows = [(1, None), (2, ""), (3, "a a a a a"), (4, "a " * 30_000), (5, "a b c " * 9_000 + "a x"),
            (6, "a b " * 8), (7, "b b b b b b"), (7, "b b b b b b"), (7, "c"), (None, "b b b b b b")]
    docs = spark.createDataFrame([(*row, None, None) for row in rows], DOCS)
    found = sorted((row.doc_id or 0, [tuple(run) for run in row.runs]) for row in with_runs(docs).collect())
    assert found == [(0, [(0, 1, 6)]), (1, []), (2, []), (3, []), (4, [(0, 1, 30_000)]),
                     (5, [(0, 3, 27_001)]), (6, [(0, 1, 8)]), (7, []), (7, [(0, 1, 6)]), (7, [(0, 1, 6)])]
    assert with_runs(docs.where(F.lit(False))).count() == 0


def test_collapsing_keeps_the_first_period():
    words = b"x a b a b a b a b y y y y y y".split()
    runs = [{"start": 1, "period": 2, "length": 8}, {"start": 9, "period": 1, "length": 6}]
    assert collapse(words, runs) == [b"x", b"a", b"b", b"y"]
    assert collapse([], []) == []
