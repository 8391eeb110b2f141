"""Packing token pieces into fixed-length sequences as a cutting-stock problem.

Pieces are counted by length class. A linear program over cutting patterns (how many pieces of
each class one sequence takes) is solved by column generation: a knapsack dynamic program
prices the best new pattern under the current duals until none improves. The rounded patterns
are then dealt out: pieces are ranked within their class, and each pattern owns a range of
ranks. Only the class counts and the patterns pass through the driver; both are bounded by the
sequence length.
"""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm import text as t
from vitrine.llm.byte_bpe import (ID_BYTES, SPLIT_PATTERN, PartIds, encode_by_parts, pack_ids,
                                  share_file)
from vitrine.session import checkpoint_root

SEQUENCE = 2048
END_ID = 1
#: Tokens per length class. A piece takes up to the end of its class, so a sequence loses half
#: a class per piece on average; the linear program has SEQUENCE / CLASS_WIDTH rows.
CLASS_WIDTH = 8


def vocabulary_ranks(tokenizer: Tokenizer) -> dict[bytes, int]:
    """Tokens of a byte-level vocabulary as bytes, with their ids. Ids follow the order of
    merges. The vocabulary writes a byte that is a visible Latin-1 character as that character,
    and the others, in order, as the characters from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(map(byte_of.__getitem__, token)): i
            for token, i in tokenizer.get_vocab(with_added_tokens=False).items()}


class TextEncoder:
    """Ids as the tokenizer file defines them; words are merged once and then remembered."""

    def __init__(self, tokenizer_json: bytes) -> None:
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        added = self.tokenizer.get_added_tokens_decoder()
        self.added = [token.content for token in added.values()]
        ranks = vocabulary_ranks(self.tokenizer)
        for i in added:
            ranks = {token: rank for token, rank in ranks.items() if rank != i}
        self.merge = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                       special_tokens={}).encode_ordinary
        self.parts = PartIds(self.merge)

    def encode(self, text: str) -> bytes:
        """Packed ids of ``text``. A text that names an added token is left to the tokenizer,
        which gives such a name an id of its own."""
        if any(token in text for token in self.added):
            return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return encode_by_parts(self.merge, self.parts, text)


def cuts(tokens: int, longest: int) -> list[tuple[int, int]]:
    """Start and end of a document's pieces: as many of ``longest`` as it fills, then a rest.
    A rest of over half that length is cut at the half: two such rests never share a sequence,
    while halves pair up."""
    edges = [*range(0, tokens, longest), tokens]
    if edges[-1] - edges[-2] > longest // 2 and edges[-1] - edges[-2] < longest:
        edges.insert(-1, edges[-2] + longest // 2)
    return list(zip(edges, edges[1:]))


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID,
                 longest: int = SEQUENCE) -> DataFrame:
    """``(doc_id, start, length, doc_tokens, ids)``: each text's ids and ``end_id``, cut into
    pieces of up to ``longest``. ``ids`` is binary: little-endian unsigned 32-bit integers.

    A null text is empty and gives one piece that holds ``end_id`` alone."""
    _, vocabulary = share_file(docs, tokenizer_file)
    end = pack_ids([end_id])

    def run(batch: pa.RecordBatch) -> dict:
        encoder = t.kept_by_worker("text encoder", lambda: TextEncoder(vocabulary.value),
                                   tokenizer_file)
        found: dict[str, list] = {n: [] for n in ("doc_id", "start", "length", "doc_tokens", "ids")}
        doc_ids = batch.column("doc_id").to_pylist()
        for doc_id, text in zip(doc_ids, t.texts_of(batch), strict=True):
            ids = encoder.encode(text) + end
            for at, to in cuts(len(ids) // ID_BYTES, longest):
                row = (doc_id, at, to - at, len(ids) // ID_BYTES, ids[at * ID_BYTES:to * ID_BYTES])
                for column, value in zip(found.values(), row, strict=True):
                    column.append(value)
        return found

    return t.map_batches(t.empty_as_blank(docs, "doc_id"), run,
                         "doc_id long, start long, length long, doc_tokens long, ids binary")


def best_pattern(values: np.ndarray, size: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern: how many pieces of class 1, 2, ... fill at most ``size``."""
    best, choice = np.zeros(size + 1), np.zeros(size + 1, int)
    for room in range(1, size + 1):
        gains = best[room - 1::-1][:len(values)] + values[:room]
        choice[room] = gain = int(gains.argmax())
        best[room] = gains[gain]
    pattern, room = np.zeros(len(values), int), size
    while room > 0 and best[room] > 0:
        pattern[choice[room]] += 1
        room -= int(choice[room]) + 1
    return float(best[size]), pattern


def cutting_patterns(demand: np.ndarray, gap: float = 1e-3) -> list[tuple[np.ndarray, int]]:
    """Patterns over the classes 1, 2, ..., len(demand), and how often to use each, so that all
    pieces are placed: the linear program by column generation, rounded down; what rounding
    leaves (less than one pattern per class) is placed largest first.

    Column generation ends when no pattern can lower the bound by more than ``gap``."""
    size = len(demand)
    used = np.flatnonzero(demand)
    if not len(used):
        return []
    rows = len(used)
    # Slightly uneven demands, so that no two patterns run out at once and the program moves on.
    wanted = demand[used] + np.random.default_rng(0).random(rows) / 10
    # At first each class has a pattern of its own, as many pieces as fit.
    fits = size // (used + 1)
    basis, inverse = np.diag(fits).astype(float), np.diag(1.0 / fits)
    amounts, costs = wanted / fits, np.ones(rows)
    for _ in range(50 * rows):
        duals = np.einsum("i,ij->j", costs, inverse)
        spare = int(duals.argmin())
        if duals[spare] < -1e-9:  # better to have room for more pieces of a class than it has
            column, cost = -np.eye(rows)[spare], 0
        else:
            values = np.zeros(size)
            values[used] = duals
            worth, pattern = best_pattern(values, size)
            if worth <= 1 + gap:
                break
            column, cost = pattern[used], 1
        change = np.einsum("ij,j->i", inverse, column)
        ratios = np.full(rows, np.inf)
        np.divide(amounts, change, out=ratios, where=change > 1e-9)
        leaves = int(ratios.argmin())
        step = ratios[leaves]
        amounts = np.maximum(amounts - step * change, 0)
        amounts[leaves] = step
        pivot = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, pivot)
        inverse[leaves] = pivot
        basis[:, leaves], costs[leaves] = column, cost

    left = demand.astype(int).copy()
    chosen: Counter[tuple[int, ...]] = Counter()
    for k in sorted(np.flatnonzero(costs), key=lambda k: -amounts[k]):
        pattern = np.zeros(size, int)
        pattern[used] = basis[:, k].round()
        needed = pattern > 0
        times = min(int(amounts[k] + 1e-6), int((left[needed] // pattern[needed]).min()))
        if times:
            left -= times * pattern
            chosen[tuple(pattern)] += times
    while left.any():
        pattern, room = np.zeros(size, int), size
        for k in np.flatnonzero(left)[::-1]:
            take = min(int(left[k]), room // (int(k) + 1))
            pattern[k], room = take, room - take * (int(k) + 1)
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        left -= times * pattern
        chosen[tuple(pattern)] += times
    return [(np.array(pattern), times) for pattern, times in chosen.items()]


def pack(pieces: DataFrame, capacity: int = SEQUENCE, width: int = CLASS_WIDTH) -> DataFrame:
    """``pieces(doc_id, start, length, ...)`` with ``sequence_id`` and ``offset``: where each
    piece stands. Sequences hold up to ``capacity`` tokens, without gaps from offset 0, and are
    numbered from 0. Other columns stay. ``(doc_id, start)`` should name a piece; rows that
    repeat it are all placed, in any order. An empty table gives an empty result.

    ``pieces`` is written once to the checkpoint folder, so that counts, ranks and result come
    from the same rows even if executors are lost."""
    spark = pieces.sparkSession
    checkpoint_root(spark)
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = (pieces.withColumn("_class", F.ceil(F.col("length") / width).cast("int"))
              .withColumn("_share", F.pmod(F.xxhash64("doc_id", "start"), F.lit(shares)))
              .checkpoint())
    # Ranks within a class: a class is dealt to shares, so none is ranked by one task.
    counts = pieces.groupBy("_class", "_share").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_class").orderBy("_share")) - F.col("_n")
    within = Window.partitionBy("_class", "_share").orderBy("doc_id", "start")
    ranked = (pieces.withColumn("_row", F.row_number().over(within) - 1)
              .join(counts.select("_class", "_share", before.alias("_before")),
                    ["_class", "_share"])
              .withColumn("_rank", F.col("_row") + F.col("_before")))

    demand = np.zeros(capacity // width, int)
    for row in counts.groupBy("_class").agg(F.sum("_n").alias("n")).collect():
        demand[row["_class"] - 1] = row["n"]
    slots, sequence, taken = [], 0, np.zeros(len(demand), int)
    for pattern, times in cutting_patterns(demand):
        for k in np.flatnonzero(pattern):
            held = int(pattern[k])
            slots.append((int(k) + 1, int(taken[k]), int(taken[k]) + held * times, held, sequence))
            taken[k] += held * times
        sequence += times
    # At most a few slots per pattern and about as many patterns as classes: safe to broadcast.
    slot = spark.createDataFrame(
        slots, "_class int, _from long, _to long, _held int, _first long")
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "_rank")
    return (ranked.join(F.broadcast(slot), "_class")
            .where("_rank >= _from AND _rank < _to")
            .withColumn("sequence_id", F.expr("_first + (_rank - _from) DIV _held"))
            .withColumn("offset", F.sum("length").over(order) - F.col("length"))
            .drop("_class", "_share", "_row", "_before", "_rank", "_from", "_to", "_held",
                  "_first"))


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, base_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document stands in sequences of 2048 tokens, with a checksum
    of the piece's ids in place of the ids."""
    pieces = token_pieces(t.read_documents(spark, base_dir), tokenizer_path(tokenizer_dir))
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                              "doc_tokens"))


def pack_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The pieces of ``docs`` with their ids and their places in sequences of 2048 tokens."""
    return pack(token_pieces(docs, tokenizer_path()))
