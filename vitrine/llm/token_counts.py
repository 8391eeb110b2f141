"""Token counts of whole texts from a two-tier table of pre-token lengths.

A pre-token is what stands between two spaces. The vocabulary has no piece that runs across a
space, so a text has as many tokens as its pre-tokens have together. One pass finds the
frequent pre-tokens of the corpus; their lengths are broadcast. Whatever is not among them is
encoded by the worker that meets it and remembered there. Pre-tokens never leave their task,
but for the summaries of the frequent ones.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import text as t
from vitrine.session import checkpoint_root

#: Pre-tokens counted together; a block reports those that make up ``MIN_SHARE`` of it.
BLOCK = 2_000_000
MIN_SHARE = 2e-5
#: Entries of the broadcast table: no more than 1 / MIN_SHARE pre-tokens can have that share.
FREQUENT = 50_000


def frequent_pretokens(docs: DataFrame, entries: int = FREQUENT) -> list[str]:
    """The most frequent pre-tokens of all texts, at most ``entries``.

    A pre-token with a share of MIN_SHARE in the corpus has that share in at least one block,
    so blocks report only those, and each task sends a bounded summary."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        size = 0

        def report() -> pa.RecordBatch:
            found = [(p, n) for p, n in counts.items() if n >= MIN_SHARE * size and p]
            return pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in found], pa.string()),
                 pa.array([n for _, n in found], pa.int64())], names=["pretoken", "n"])

        for batch in batches:
            for text in t.texts_of(batch):
                parts = text.split(" ")
                counts.update(parts)
                size += len(parts)
                if size >= BLOCK:
                    yield report()
                    counts.clear()
                    size = 0
        yield report()

    checkpoint_root(docs.sparkSession)
    # Small, and used twice: the texts are not counted again for it.
    counts = (docs.select("text").mapInArrow(summarise, "pretoken string, n long")
              .groupBy("pretoken").agg(F.sum("n").alias("n")).checkpoint())
    return [row[0] for row in t.most_frequent(counts, entries).select("pretoken").collect()]


class PretokenLengths:
    """Token counts of pre-tokens: the broadcast tier, and what this worker has encoded."""

    def __init__(self, model: bytes, frequent: dict[str, int] | None = None) -> None:
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size()))
        self.splits = not any("▁" in p.lstrip("▁") for p in pieces)
        self.frequent = frequent or {}
        self.known = dict(self.frequent)

    def encode(self, texts: list[str]) -> list[int]:
        return list(map(len, self.encoder.encode(texts, num_threads=1)))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text. Where two spaces meet, or one ends the text, pieces made of
        spaces can cover them together, so the library encodes that text whole; so it does
        where a text holds the character that stands for a space in the vocabulary."""
        if len(self.known) > len(self.frequent) + t.CACHE_ENTRIES:
            self.known = dict(self.frequent)
        split = [text.split(" ") for text in texts]
        whole = [i for i, parts in enumerate(split) 
                 if not self.splits or "" in parts or "▁" in texts[i]]
        for i in whole:
            split[i] = []
        missing = list(set(chain.from_iterable(split)).difference(self.known))
        self.known.update(zip(missing, self.encode(missing), strict=True))
        counts = [sum(map(self.known.__getitem__, parts)) for parts in split]
        for i, n in zip(whole, self.encode([texts[i] for i in whole]), strict=True):
            counts[i] = n
        return counts


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096,
                 entries: int = FREQUENT) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs(doc_id, text)``.

    A null text is empty and has no tokens; repeated rows are counted each; other columns are
    ignored; an empty table gives an empty result. ``entries`` changes the speed alone."""
    with open(model_file, "rb") as file:
        model = file.read()
    frequent = frequent_pretokens(docs, entries)
    lengths = dict(zip(frequent, PretokenLengths(model).encode(frequent), strict=True))
    shared = docs.sparkSession.sparkContext.broadcast((model, lengths))
    version = uuid.uuid4().hex

    def count(batch: pa.RecordBatch) -> dict:
        table = t.kept_by_worker("pretoken lengths", lambda: PretokenLengths(*shared.value),
                                 version)
        return {"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"),
                "n_tokens": table.count(t.texts_of(batch))}

    sized = t.empty_as_blank(docs, "doc_id").withColumn(
        "n_bytes", F.octet_length("text").cast("long"))
    return (t.map_batches(sized, count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, base_dir: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document by the 32k piece vocabulary, and whether they pass 4096."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(t.read_documents(spark, base_dir),
                        os.path.join(folder, "piece_bpe_32k.model"))
