"""Stretches of text that repeat themselves, such as a sentence copied twenty times in a row.

A run is a stretch of words whose smallest period is at most a quarter of its length, and that no
neighbouring word extends. Periods are searched octave by octave: from m up to 2 m words. Every m-th
word is a boundary. A run with such a period holds, for some boundary b and its period q, the same 2 m
words at b and at b + q. Fingerprints of 2 m words find these places for all texts of a batch at once.

Around each such boundary, or the first and last of a row of them, a tile of a few m words is cut out
and solved on its own. Z-functions from the boundary, onward and backward, tell how far the period
reaches and whether a smaller one explains it. Neighbouring tiles overlap. Their fragments meet again
by text and period, and are stitched together. So a long text spreads over many tasks, and ordinary
text sends nothing.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm import text as t

#: A run is at least this many times as long as its period, and has at least MIN_WORDS words.
PERIODS, MIN_WORDS = 4, 6
TILE = "key long, m int, first long, last long, q int, before array<long>, after array<long>"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def candidates(hashes: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(m, firsts, lasts, periods)`` for each octave: where the same 2 m words stand at a boundary
    and one period later. Boundaries in a row with the same period are one entry, from the first to
    the last. ``longest`` is the length of the longest text in ``hashes``.

    If they stand at two places within an octave, a smaller period explains both, as 2 m words with
    two such periods have their greatest common divisor as a period. Those are left out here."""
    prints, m = hashes, 1
    while PERIODS * m <= longest:
        prints = prints[:-m] * _MIX + (prints[m:] ^ (prints[m:] >> np.uint64(29)))
        rows = np.pad(prints, (0, m + -len(prints) % m)).reshape(-1, m)
        same = rows[1:] == rows[:-1, :1]
        found = np.flatnonzero(same.sum(axis=1) == 1)
        if len(found):
            periods = m + same[found].argmax(axis=1)
            parted = np.flatnonzero((np.diff(found) != 1) | (np.diff(periods) != 0))
            first, last = np.append(0, parted + 1), np.append(parted, len(found) - 1)
            yield m, found[first] * m, found[last] * m, periods[first]
        m *= 2


def z_function(words: list[int], size: int) -> list[int]:
    """For each place below ``size``, how many words from there on equal those from the start."""
    z = [0] * size
    left = right = 0
    for i in range(1, size):
        length = min(right - i, z[i - left]) if i < right else 0
        while i + length < len(words) and words[length] == words[i + length]:
            length += 1
        z[i] = length
        if i + length > right:
            left, right = i, i + length
    return z


def solve(m: int, q: int, apart: int, before: list[int], after: list[int]) -> tuple[int, int] | None:
    """How far before the first and after the last boundary words equal those ``q`` words later; None
    if a smaller period explains it, or if a run of this period can't come of it.

    The boundaries are ``apart`` words apart, all of which are equal to those ``q`` words later.
    ``after`` holds the words from the last one on, ``before`` those up to ``q`` words after the first
    one, backward."""
    onward = z_function(after, q + 1)
    if max(onward[1:m], default=0) >= q or onward[q] < 2 * m:
        return None
    # How far the words before the boundary, read backward, equal those before boundary + q.
    back = 0
    while back + q < len(before) and before[back] == before[back + q]:
        back += 1
    # A fragment that ends inside the tile is complete, so it must be long enough by itself.
    complete = back + q < len(before) and onward[q] + q < len(after)
    if complete and back + apart + onward[q] < (PERIODS - 1) * q:
        return None
    return back, onward[q]


def tiles(docs: DataFrame) -> DataFrame:
    """The tiles around possible runs in ``docs(key, text)``."""

    def cut(batch: pa.RecordBatch) -> dict:
        keys = np.array(batch.column("key").to_pylist(), np.int64)
        texts = [t.words(text) for text in t.texts_of(batch)]
        sizes = np.array([len(words) for words in texts])
        # One more word after each text equals no other, so nothing reaches across texts.
        ends = np.cumsum(sizes + 1)
        marks = [b"end of text %d" % number for number in range(len(texts))]
        hashes = t.hash_words([word for words, mark in zip(texts, marks, strict=True)
                               for word in (*words, mark)])
        found: dict[str, list] = {
            name: [] for name in ("key", "m", "first", "last", "q", "before", "after")}
        signed = hashes.view(np.int64)
        for m, firsts, lasts, periods in candidates(hashes, int(sizes.max(initial=0))):
            text = np.searchsorted(ends, firsts, side="right")
            starts = ends[text] - sizes[text] - 1
            for number, first, last, q, start, end in zip(text, firsts, lasts, periods, starts, ends[text],
                                                          strict=True):
                found["key"].append(keys[number])
                found["m"].append(m)
                found["first"].append(first - start)
                found["last"].append(last - start)
                found["q"].append(q)
                found["before"].append(signed[max(start, first - m):first + q][::-1])
                found["after"].append(signed[last:min(end, last + 3 * m + q)])
        return found

    return t.map_batches(docs.select("key", "text"), cut, TILE)


def fragments(cut: DataFrame) -> DataFrame:
    """``(key, q, low, high)``: where words equal those ``q`` words later, tile by tile."""

    def run(batch: pa.RecordBatch) -> dict:
        found: dict[str, list] = {"key": [], "q": [], "low": [], "high": []}
        for row in batch.to_pylist():
            reach = solve(row["m"], row["q"], row["last"] - row["first"], row["before"], row["after"])
            if reach:
                found["key"].append(row["key"])
                found["q"].append(row["q"])
                found["low"].append(row["first"] - reach[0])
                found["high"].append(row["last"] + reach[1])
        return found

    return t.map_batches(cut, run, "key long, q int, low long, high long")


def find_runs(docs: DataFrame) -> DataFrame:
    """``(key, start, length, period)`` for every run of words in ``docs(key, text)``.

    Words are numbered from 0. A text that is null or has fewer than 6 words has no runs. Rows with
    equal keys must have equal texts, and count once."""
    # Tiles of one text start in one task; they are dealt out before they are solved.
    spread = tiles(docs).repartition("key", "m", "first")
    by_start = Window.partitionBy("key", "q").orderBy("low", "high")
    reached = F.max("high").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("low") <= F.col("reached"), 0).otherwise(1)
    stitched = (fragments(spread).withColumn("reached", reached)
                .withColumn("piece", F.sum(begins).over(by_start))
                .groupBy("key", "q", "piece").agg(F.min("low").alias("start"), F.max("high").alias("high")))
    length = F.col("high") - F.col("start") + F.col("q")
    return (stitched.select("key", "start", length.alias("length"), F.col("q").cast("long").alias("period"))
            .where(F.col("length") >= F.greatest(F.lit(MIN_WORDS), PERIODS * F.col("period"))))


def with_runs(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` with ``runs``, the runs of each text by start and period.

    Rows that repeat an id keep their own texts and runs; a text without runs has an empty list.
    Other columns are left out."""
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    runs = find_runs(keyed).groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    return (keyed.join(runs, "key", "left")
            .select("doc_id", "text", F.coalesce("runs", F.array().cast(runs.schema["runs"].dataType))
                    .alias("runs")))


def collapse(words: list[bytes], runs: list[dict]) -> list[bytes]:
    """The words that are left when every run keeps only its first period."""
    # Rises where a dropped stretch begins and falls where it ends.
    depth = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        depth[run["start"] + run["period"]] += 1
        depth[run["start"] + run["length"]] -= 1
    dropped = depth.cumsum() > 0
    return [word for word, drop in zip(words, dropped[:-1].tolist(), strict=True) if not drop]
