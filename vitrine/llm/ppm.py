"""Scoring texts with a byte model of the PPM family (prediction by partial matching).

The model predicts every byte of a text, and its end, from the ORDER bytes before it, across
words and lines. An unseen byte costs an escape to the next shorter context, where what the
longer one could have given is excluded. All contexts of the training texts count, however rare.

The model adapts to each text: what followed a context earlier in the text weighs in as if the
corpus had shown that context HISTORY times.

The counts never meet in one place. Texts are dealt out in blocks, and each block reports its
distinct contexts with their next bytes. Those that end in the same bytes come together in one
part of the model, which has all that an escape can lead to; their chances go back to the blocks.

For comparison, texts are also scored by the smoothed frequencies of their words. The most
frequent words are looked up in a broadcast table; the others are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.llm import text as t
from vitrine.session import checkpoint_root

#: Longest context in bytes. A context, its next byte and the order fit one 64-bit key.
ORDER = 6
#: Every part of the model has the contexts up to this length: at most 2 ** 24 counts.
SHARED = 2
#: Bytes of text that are scored together.
TEXT_BLOCK = 8_000_000
#: Texts, and bytes of them, whose grams are in memory at once, where that is possible. A gram has 7
#: bytes; the number of its text takes the eighth.
PIECE_TEXTS, PIECE_BYTES = 256, 2_000_000
#: Parts of the model for up to PARTS_FOR bytes of text; four times the text has twice the parts, as
#: blocks grow in number too. The last SHARED + 1 bytes of a context decide where it belongs.
PARTS, PARTS_FOR = 512, 1 << 30
#: How often the corpus counts as having shown a context, against its earlier uses in a text.
HISTORY = 20
#: Words in the broadcast table, at most.
FREQUENT = 200_000
#: Words counted together before a task reports them.
BLOCK = 2_000_000
#: Stands before and after each text; UTF-8 never holds it.
EDGE = b"\xff"
BYTE = np.uint64(8)


def byte_grams(text: str) -> np.ndarray:
    """For every byte of the text and its end: the ORDER bytes before it and itself, as one
    number."""
    buffer = EDGE * 7 + text.encode() + EDGE
    # Numbers of eight bytes that overlap: one starts at every byte.
    recent = np.ndarray(len(buffer) - 7, ">u8", buffer, strides=1).astype(np.uint64)
    recent &= np.uint64((1 << 8 * (ORDER + 1)) - 1)
    return recent


def grams_of(texts: list[str]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *map(byte_grams, texts)])


def key(order: int, recent: np.ndarray) -> np.ndarray:
    """A context of ``order`` bytes and the byte after it, with the order in the top byte."""
    return (recent & np.uint64((1 << 8 * (order + 1)) - 1)) | np.uint64(order << 56)


def starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal ``keys`` starts."""
    return np.flatnonzero(np.append(np.ones(len(keys[:1]), bool), keys[1:] != keys[:-1]))


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``; the runs start at ``first``."""
    return np.add.reduceat(values, first) if len(first) else np.zeros(0)


@dataclass(frozen=True)
class ByteModel:
    """``grams``: sorted keys of a context and a byte, with their counts. ``contexts``: sorted
    keys without the byte, with the sum and number of counts, and the same for the next shorter
    context once the bytes seen here are excluded."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    distinct: np.ndarray
    total_after: np.ndarray
    distinct_after: np.ndarray

    @staticmethod
    def of(grams: np.ndarray, counts: np.ndarray) -> ByteModel:
        """From keys in any order; counts of equal keys are added up."""
        by_key = np.argsort(grams)
        grams = grams[by_key]
        first = starts(grams)
        grams, counts = grams[first], sums(counts[by_key].astype(float), first)
        first = starts(grams >> BYTE)
        contexts, distinct = grams[first] >> BYTE, np.diff(np.append(first, len(grams)))
        shorter_counts, parent = np.zeros(len(grams)), np.arange(len(first))
        for k in range(1, ORDER + 1):
            low, high = np.searchsorted(grams, np.array([k, k + 1], np.uint64) << np.uint64(56))
            shorter = key(k - 1, grams[low:high])
            shorter_counts[low:high] = counts[np.searchsorted(grams, shorter)]
            here = slice(*np.searchsorted(first, (low, high)))
            parent[here] = np.searchsorted(contexts, shorter[first[here] - low] >> BYTE)
        total = sums(counts, first)
        return ByteModel(grams, *(x.astype(np.float32) if x.dtype != np.uint64 else x for x in (
            counts, contexts, total, distinct, total[parent] - sums(shorter_counts, first),
            distinct[parent] - distinct)))

    def log10(self, recent: np.ndarray) -> np.ndarray:
        """The log10 probability of the last byte of each of ``recent`` after the others."""
        cost = np.zeros(len(recent))
        total, distinct = np.full(len(recent), -1.0), np.zeros(len(recent))
        open_ = np.arange(len(recent))
        for order in range(ORDER, -1, -1):
            at = open_
            wanted = key(order, recent[at])
            context = np.searchsorted(self.contexts, wanted >> BYTE)
            known = context < len(self.contexts)
            known[known] = self.contexts[context[known]] == wanted[known] >> BYTE
            at, wanted, context = at[known], wanted[known], context[known]
            fresh = total[at] < 0
            total[at[fresh]] = self.total[context[fresh]]
            distinct[at[fresh]] = self.distinct[context[fresh]]
            gram = np.searchsorted(self.grams, wanted).clip(0, len(self.grams) - 1)
            hit = self.grams[gram] == wanted
            whole = total[at] + distinct[at]
            cost[at[hit]] += np.log10(self.counts[gram[hit]] / whole[hit])
            missed = at[~hit]
            escape = distinct[missed] > 0
            cost[missed[escape]] += np.log10(distinct[missed[escape]] / whole[~hit][escape])
            total[missed] = self.total_after[context[~hit]]
            distinct[missed] = self.distinct_after[context[~hit]]
            done = np.zeros(len(recent), bool)
            done[at[hit]] = True
            open_ = open_[~done[open_]]
        if len(open_):  # bytes that no text has shown
            cost[open_] -= np.log10(256 - np.searchsorted(self.grams, np.uint64(1 << 56)))
        return cost


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n, learnt)``: how often each lower-cased word occurs in all texts and in those
    with ``learns``."""

    def report(words: list[pa.Array], learns: list[np.ndarray]) -> pa.RecordBatch:
        coded = pa.concat_arrays(words).dictionary_encode()
        codes, size = coded.indices.to_numpy(), len(coded.dictionary)
        return pa.RecordBatch.from_arrays(
            [coded.dictionary, pa.array(np.bincount(codes, minlength=size)),
             pa.array(np.bincount(codes[np.concatenate(learns)], minlength=size))],
            names=["word", "n", "learnt"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, learns, size = [], [], 0
        for batch in batches:
            found, text = t.all_lower_words(batch.column("text"))
            words.append(found)
            learns.append(batch.column("learns").to_numpy(zero_copy_only=False)[text])
            size += len(found)
            if size >= BLOCK:
                yield report(words, learns)
                words, learns, size = [], [], 0
        if words:
            yield report(words, learns)

    return (docs.select("text", "learns").mapInArrow(count, "word binary, n long, learnt long")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("learnt").alias("learnt")))


def short_grams(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of all contexts up to SHARED bytes with their next byte, in the texts
    with ``learns``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << 8 * (SHARED + 1), np.int64)
        for batch in batches:
            found, n = np.unique((grams_of(t.texts_of(batch)) & np.uint64(len(totals) - 1))
                                 .astype(np.uint32), return_counts=True)
            totals[found.astype(np.int64)] += n
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])],
                                         names=["gram", "n"])

    rows = (docs.where("learns").select("text").mapInArrow(count, "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")).toArrow())
    recent, n = rows.column("gram").to_numpy().astype(np.uint64), rows.column("n").to_numpy()
    return (np.concatenate([key(k, recent) for k in range(SHARED + 1)]),
            np.concatenate([n] * (SHARED + 1)))


def dealt_grams(found: np.ndarray, learns: np.ndarray,
                parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ones of the ``byte_grams`` ``found`` by part of the model, how many of each
    ``learns`` marks, and where the second and later parts start. Their order does not matter."""
    # Sorted by their last bytes, neighbours are alike and compress well. The lowest byte is free.
    marked = found.byteswap()
    marked |= learns
    marked.sort()
    first = starts(marked)
    times, marked = np.diff(np.append(first, len(marked))), marked[first]
    first = starts(marked >> BYTE)
    n = sums(times * (marked & np.uint64(1)).view(np.int64), first).astype(np.uint64)
    found = (marked[first] >> BYTE << BYTE).byteswap()
    end = (found >> BYTE) & np.uint64((1 << 8 * (SHARED + 1)) - 1)
    part = (end * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)
    order = np.argsort(part.astype(np.uint16 if parts <= 1 << 16 else np.uint32), kind="stable")
    return found[order], n[order], np.searchsorted(part[order], np.arange(1, parts))


def marked_grams(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``byte_grams`` of all ``texts(text, learns)`` in a row, whether their text learns, and the
    number of their text."""
    grams = [byte_grams(text) for text in t.texts_of(texts)]
    sizes = [len(found) for found in grams]
    learns = texts.column("learns").to_numpy().astype(np.uint8)
    return (np.concatenate([np.zeros(0, np.uint64), *grams]), np.repeat(learns, sizes),
            np.repeat(np.arange(len(grams), dtype=np.uint32), sizes))


def in_pieces(texts: pa.Table) -> Iterator[pa.Table]:
    """``texts`` in order, a few at a time: up to PIECE_TEXTS texts of about PIECE_BYTES bytes, or
    one text."""
    ends = np.cumsum(pc.binary_length(texts.column("text")).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // PIECE_BYTES)
                          | np.diff(np.arange(len(ends)) // PIECE_TEXTS)) + 1
    for low, high in zip([0, *cuts], [*cuts, len(texts)]):
        yield texts.slice(low, high - low)


class Finder:
    """Finds where ``table``, a row of distinct numbers, holds numbers that are all in it.

    Fastest if both are in order: then neighbours are found close to each other."""

    def __init__(self, table: np.ndarray) -> None:
        self.order = np.argsort(table, kind="stable")
        self.table = table[self.order]

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        return self.order[np.searchsorted(self.table, wanted)]


def places(texts: pa.Table, place_of: Finder) -> tuple[np.ndarray, np.ndarray]:
    """The place of every gram of up to PIECE_TEXTS ``texts``, and the number of its text. They are in
    order of the grams, so that each gram is looked up once."""
    recent, _, number = marked_grams(texts)
    recent <<= BYTE
    recent |= number
    recent.sort()
    text = (recent & np.uint64(PIECE_TEXTS - 1)).astype(np.uint32)
    recent >>= BYTE
    first = starts(recent)
    return np.repeat(place_of(recent[first]), np.diff(np.append(first, len(recent)))), text


def shrink(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed: first all their lowest bytes, then the next ones."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()
    return pa.compress(planes, "zstd", asbytes=True)


def restore(packed: bytes, size: int) -> np.ndarray:
    """The ``size`` numbers that ``shrink`` compressed."""
    planes = pa.decompress(packed, 8 * size, "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(8, size).T.copy().view(np.uint64).reshape(size)


def byte_chances(placed: DataFrame, parts: int) -> DataFrame:
    """``(block, part, size, chances)``: the chances of the ``dealt_grams`` of each block of
    ``placed(block, text, learns)``."""
    shared = placed.sparkSession.sparkContext.broadcast(short_grams(placed))

    def count(texts: pa.Table) -> pa.Table:
        found, n, cuts = dealt_grams(*marked_grams(texts)[:2], parts)
        pieces = [[shrink(x) for x in np.split(values, cuts)] for values in (found, n)]
        return pa.table({"part": pa.array(range(parts), pa.int32()),
                         "block": pa.array([texts.column("block")[0].as_py()] * parts, pa.int64()),
                         "size": pa.array(np.diff([0, *cuts, len(found)]), pa.int64()),
                         "grams": pa.array(pieces[0], pa.binary()),
                         "n": pa.array(pieces[1], pa.binary())})

    def predict(rows: pa.Table) -> pa.Table:
        sizes = rows.column("size").to_pylist()
        grams, counts = ([restore(x, size) for x, size in
                          zip(rows.column(name).to_pylist(), sizes, strict=True)]
                         for name in ("grams", "n"))
        found, n = np.concatenate(grams), np.concatenate(counts)
        order = np.argsort(found)
        first = starts(found[order])
        found, n = found[order][first], sums(n[order], first)
        learnt, (keys, short) = n > 0, shared.value
        model = ByteModel.of(
            np.concatenate([keys, *(key(k, found[learnt]) for k in range(SHARED + 1, ORDER + 1))]),
            np.concatenate([short, *[n[learnt]] * (ORDER - SHARED)]))
        chances = (10 ** model.log10(found)).astype(np.float32)
        return pa.table({"block": rows.column("block"), "part": rows.column("part"),
                         "size": rows.column("size"),
                         "chances": pa.array([
                             pa.compress(chances[np.searchsorted(found, x)].tobytes(), "zstd", asbytes=True)
                             for x in grams], pa.binary())})

    return (placed.groupBy("block").applyInArrow(
        count, "part int, block long, size long, grams binary, n binary")
            .groupBy("part").applyInArrow(
                predict, "block long, part int, size long, chances binary"))


def adapted(gram: np.ndarray, text: np.ndarray, contexts: np.ndarray, chances: np.ndarray,
            texts: int) -> np.ndarray:
    """The log10 probability of each of ``texts`` texts. For every byte of them, ``gram`` is the number
    of its gram and ``text`` that of its text; ``contexts`` and ``chances`` belong to the grams.

    What a byte costs depends on how often its context, alone and with the byte, stood earlier in the
    text. Only sums matter, so both are counted in order of size instead of in order of the text."""
    half, low = np.uint64(32), np.uint64((1 << 32) - 1)
    result = np.zeros(texts)
    for sign, group in ((1, gram), (-1, contexts[gram])):
        keys = group.astype(np.uint64)
        keys <<= half
        keys |= text
        keys.sort()
        first = starts(keys)
        uses, keys = np.diff(np.append(first, len(keys))), keys[first]
        if sign > 0:
            whole = HISTORY * chances[(keys >> half).view(np.int64)].astype(float)
            costs = np.log(whole)
            again = np.flatnonzero(uses > 1)
            times = uses[again]
            first = np.cumsum(times) - times
            earlier = np.arange(times.sum()) - np.repeat(first, times)
            costs[again] = sums(np.log(earlier + np.repeat(whole[again], times)), first)
        else:
            costs = np.log(np.arange(uses.max(initial=0)) + HISTORY).cumsum()[uses - 1]
        result += sign * np.bincount((keys & low).view(np.int64), costs, texts)
    return result / math.log(10)


def word_scores(texts: pa.Array, table: pa.Array,
                values: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
    """For each text: the number of its words, the sum of the rows of ``values`` that belong to its
    words in ``table``, and its other distinct words with how often each occurs."""
    words, text = t.all_lower_words(texts)
    at = pc.index_in(words, value_set=table)
    row, known = at.drop_null().to_numpy(), at.is_valid().to_numpy(zero_copy_only=False)
    total = np.column_stack([np.bincount(text[known], column[row], len(texts)) for column in values.T])
    others = words.filter(at.is_null()).dictionary_encode()
    rare, times = np.unique(text[~known] << 32 | others.indices.to_numpy(), return_counts=True)
    ends = pa.array(np.searchsorted(rare >> 32, np.arange(len(texts) + 1)), pa.int32())
    return (np.bincount(text, minlength=len(texts)), total,
            pa.ListArray.from_arrays(ends, others.dictionary.take(pa.array(rare & ((1 << 32) - 1)))),
            pa.ListArray.from_arrays(ends, pa.array(times)))


def score(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, learns)`` scored by a model of the texts with ``learns``.

    Returns for each row: ``doc_id``, ``learns``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that the training texts hold), ``train_tokens``, ``base_score`` (log10 probability
    under smoothed token frequencies) and ``score`` (under the adaptive model). A null text is empty:
    its end is its only token. Repeated rows are scored each. If no text learns, every byte
    costs as much as any other."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    t.use_short_batches(spark)
    docs = t.empty_as_blank(docs, "doc_id", "learns")
    counts = count_words(docs).checkpoint()
    ends, size = docs.agg(F.count_if("learns"), F.sum(F.octet_length("text") + 1)).first()
    words, distinct = counts.where("learnt > 0").agg(F.sum("learnt"), F.count("*")).first()
    train_tokens, distinct = (words or 0) + ends, distinct + (ends > 0)
    smoothed = train_tokens + 0.1 * (distinct + 1)
    weighed = counts.select("word", "n", (F.col("learnt") > 0).cast("double").alias("known"),
                            F.log10((F.col("learnt") + 0.1) / smoothed).alias("base"))
    top = t.most_frequent(weighed, FREQUENT).select("word", "known", "base").toArrow()
    table = spark.sparkContext.broadcast((
        pa.array(top.column("word").to_pylist(), pa.binary()),
        np.column_stack([top.column(name).to_numpy() for name in ("known", "base")])))
    end = np.array([ends > 0, math.log10((ends + 0.1) / smoothed)])
    schema = StructType.fromDDL("doc_id long, learns boolean, n_tokens long, known double, "
                                "base double, score double, rare array<binary>, times array<long>")

    def add_up(texts: pa.Table, model: pa.Table) -> pa.Table:
        grams = dealt_grams(*marked_grams(texts)[:2], parts)[0]
        model = model.sort_by("part")
        chances = np.frombuffer(b"".join(
            pa.decompress(x, 4 * size, "zstd", asbytes=True) for x, size in zip(
                model.column("chances").to_pylist(), model.column("size").to_pylist(), strict=True)),
            np.float32)
        order = np.argsort(grams)
        grams, chances = grams[order], chances[order]
        contexts = np.unique(grams >> BYTE, return_inverse=True)[1]
        place_of = Finder(grams)
        scores = [adapted(*places(few, place_of), contexts, chances, len(few))
                  for few in in_pieces(texts)]
        n, total, rare, times = word_scores(texts.column("text").combine_chunks(), *table.value)
        known, base = (end + total).T
        columns = (texts.column("doc_id"), texts.column("learns"), pa.array(n + 1), pa.array(known),
                   pa.array(base), pa.array(np.concatenate(scores)), rare, times)
        return pa.table([column.cast(field.type) for column, field in
                         zip(columns, to_arrow_schema(schema), strict=True)], schema.names)

    blocks = -(-(size or 1) // TEXT_BLOCK)
    parts = math.ceil(PARTS * max(1, (size or 1) / PARTS_FOR) ** 0.5)
    placed = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    # Written once: the row numbers must not change between the two uses below.
    texts = (placed.groupBy("block").cogroup(byte_chances(placed, parts).groupBy("block"))
             .applyInArrow(add_up, schema)
             .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    rest = (texts.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r"))
            .select("row", F.col("r.rare").alias("word"), "r.times")
            .join(weighed.select("word", F.col("known").alias("known_rest"),
                                 F.col("base").alias("base_rest")), "word")
            .groupBy("row").agg(F.sum(F.col("known_rest") * F.col("times")).alias("known_rest"),
                                F.sum(F.col("base_rest") * F.col("times")).alias("base_rest")))
    total = {c: F.col(c) + F.coalesce(f"{c}_rest", F.lit(0.0)) for c in ("known", "base")}
    return texts.drop("rare", "times").join(rest, "row", "left").select(
        "doc_id", "learns", "n_tokens", total["known"].cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        total["base"].alias("base_score"), "score")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every document. A tenth of them, by a checksum of the id, is held out; the
    model learns from the others."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = t.read_documents(spark, base_dir).select(
        "doc_id", "text", F.coalesce(~held_out, F.lit(True)).alias("learns"))
    return score(docs).select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens",
                              "n_known", "train_tokens", "base_score", "score")
