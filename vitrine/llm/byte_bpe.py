"""Byte-level BPE of whole texts by joining encoded halves.

A text is cut in halves until a piece is short; short pieces are encoded, and neighbours are
joined on the way up. Only the seam can change in a join: the split pattern starts a new match
wherever a space follows a visible character, whatever stands before or after, so tokens
outside the nearest two such places are final. The window around the seam grows until it has
one on either side, and that window alone is encoded again. Decoding concatenates up the same
tree.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import text as t

#: How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: Characters of a piece that is encoded without halving it further.
LEAF = 4096
#: Characters on either side of a seam that are searched first.
WINDOW = 32
ID_BYTES = 4


class _Spaces(ValueError):
    """A space meets other white space, which one match can cover."""


class PartIds(dict):
    """Packed ids of a space and the word after it, remembered by that word."""

    def __init__(self, encode) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, part: str) -> bytes:
        if not part or part[0].isspace():
            raise _Spaces
        ids = self[part] = pack_ids(self.encode(" " + part))
        return ids


def pack_ids(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


def encode_by_parts(encode, parts: PartIds, text: str) -> bytes:
    """Packed ids of ``text``, word by word where only single spaces part the words."""
    if len(parts) > t.CACHE_ENTRIES:
        parts.clear()
    first, *rest = text.split(" ")
    try:
        return pack_ids(encode(first)) + b"".join(map(parts.__getitem__, rest))
    except _Spaces:
        return pack_ids(encode(text))


def parse_ranks(file: bytes) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in file.splitlines() if line)}


class TreeEncoder:
    """Encodes and decodes texts of any length; see the module."""

    def __init__(self, ranks: dict[bytes, int], leaf: int = LEAF) -> None:
        self.bpe = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                     special_tokens={})
        self.parts = PartIds(self.bpe.encode_ordinary)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.leaf = leaf

    def encode(self, text: str) -> bytes:
        """Packed ids of ``text``."""
        return self._node(text, 0, len(text))

    def _node(self, text: str, start: int, end: int) -> bytes:
        if end - start <= self.leaf:
            return self._piece(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._node(text, start, middle),
                          self._node(text, middle, end))

    def _piece(self, text: str) -> bytes:
        return encode_by_parts(self.bpe.encode_ordinary, self.parts, text)

    def _join(self, text: str, start: int, seam: int, end: int, left: bytes,
              right: bytes) -> bytes:
        low, high = last_break(text, start, seam), first_break(text, seam, end)
        if low == seam:
            return left + right
        again = self._piece(text[low:high])
        before, after = self._piece(text[low:seam]), self._piece(text[seam:high])
        return left[:len(left) - len(before)] + again + right[len(after):]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        if len(ids) <= self.leaf:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _breaks(text: str, at: int) -> bool:
    return text[at] == " " and not text[at - 1].isspace()


def last_break(text: str, start: int, seam: int) -> int:
    """The last place up to ``seam`` where a match surely starts, else ``start``."""
    if seam < len(text) and _breaks(text, seam):
        return seam
    window, at = WINDOW, seam
    while at > start:
        at = text.rfind(" ", max(start + 1, seam - window), at)
        if at > start and _breaks(text, at):
            return at
        if at < 0:
            if seam - window <= start:
                return start
            at, window = seam - window, 2 * window
    return start


def first_break(text: str, seam: int, end: int) -> int:
    """The first place after ``seam`` where a match surely starts, else ``end``."""
    at = text.find(" ", seam + 1, end)
    while at >= 0 and not _breaks(text, at):
        at = text.find(" ", at + 1, end)
    return at if at >= 0 else end


def _encoder(ranks) -> TreeEncoder:
    return t.kept_by_worker("tree encoder", lambda: TreeEncoder(parse_ranks(ranks[1].value)),
                            ranks[0])


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``(doc_id, n_tokens, ids)`` for every row of ``docs(doc_id, text)``; ``ids`` is binary:
    little-endian unsigned 32-bit integers.

    A null text is empty and has no ids; repeated rows are encoded each; other columns are
    ignored; an empty table gives an empty result."""
    ranks = share_file(docs, ranks_file)

    def run(batch: pa.RecordBatch) -> dict:
        encoder = _encoder(ranks)
        ids = [encoder.encode(text) for text in t.texts_of(batch)]
        return {"doc_id": batch.column("doc_id"), "ids": ids,
                "n_tokens": [len(x) // ID_BYTES for x in ids]}

    return t.map_batches(t.empty_as_blank(docs, "doc_id"), run,
                         "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded(doc_id, n_tokens, ids)`` with the column ``decoded``: the UTF-8 bytes."""
    ranks = share_file(encoded, ranks_file)

    def run(batch: pa.RecordBatch) -> dict:
        encoder = _encoder(ranks)
        decoded = [encoder.decode(np.frombuffer(ids or b"", "<u4"))
                   for ids in batch.column("ids").to_pylist()]
        return {**{n: batch.column(n) for n in ("doc_id", "n_tokens", "ids")}, "decoded": decoded}

    return t.map_batches(encoded.select("doc_id", "n_tokens", "ids"), run,
                         "doc_id long, n_tokens long, ids binary, decoded binary")


def share_file(df: DataFrame, path: str):
    """``(path, broadcast bytes)`` of a vocabulary file, which only the driver has to see."""
    with open(path, "rb") as file:
        return path, df.sparkSession.sparkContext.broadcast(file.read())


def encoded_documents(spark: SparkSession, base_dir: str,
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded by the multilingual 50k byte vocabulary and decoded again, as
    digests of the ids and of the decoded bytes."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks_file = os.path.join(folder, "byte_bpe_multi_50k.tiktoken")
    encoded = encode(t.read_documents(spark, base_dir), ranks_file)
    return decode(encoded, ranks_file).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
