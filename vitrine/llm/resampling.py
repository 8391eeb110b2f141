"""Choosing documents by importance resampling.

Two generative models count hashed words and word pairs: one over all documents, one over
labelled documents of the wanted kind (good and not toxic). A document's weight is the ratio of
its likelihoods under the two. Documents are drawn without replacement in proportion to their
weight: Gumbel noise is added to the logarithm of each weight, and the k highest are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import text as t
from vitrine.session import checkpoint_root

#: Words need many buckets, as a few of them can make a text unwanted; pairs need fewer.
WORD_BITS, PAIR_BITS = 20, 16
BUCKETS = (1 << WORD_BITS) + (1 << PAIR_BITS)
#: Labelled documents used at most: three quarters for the model of wanted text, the rest to
#: find how many documents to draw.
LABELLED = 60_000
#: Occurrences added to both counts of a bucket.
PRIOR = 1
#: Standard deviations by which a bucket's count in wanted text must differ from what all text
#: leads to expect. Smaller differences are taken for chance, and would drown the telling words
#: in long texts.
DEVIATIONS = 5
SEED = 20
#: Unwanted documents that must be avoided for each wanted one that is lost.
PRICE = 5


@dataclass(frozen=True)
class Selector:
    """``log_ratio`` by bucket, and the noisy log weight from which documents are drawn."""

    log_ratio: np.ndarray
    threshold: float


def buckets(text: str) -> np.ndarray:
    """Buckets of the text's words and pairs of neighbouring words."""
    hashes = t.hash_words(t.words(text))
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]) * np.uint64(
        0xC2B2AE3D27D4EB4F)
    return np.concatenate([hashes >> np.uint64(64 - WORD_BITS),
                           (pairs >> np.uint64(64 - PAIR_BITS)) + np.uint64(1 << WORD_BITS)]
                          ).astype(np.int64)


def labelled_sample(labels: DataFrame, size: int = LABELLED) -> DataFrame:
    """``(doc_id, wanted, tests)`` for at most ``size`` labelled documents, drawn by a hash of
    their id. Null labels count as unwanted. One row for each id."""
    drawn = F.xxhash64("doc_id", F.lit(SEED))
    # About as many as needed pass the first draw, wherever they are; the sort takes the rest off.
    share = min(1.0, 1.05 * size / max(1, labels.count()))
    labels = labels.where(F.pmod(drawn, F.lit(1 << 30)) < int(share * (1 << 30)))
    wanted = F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    return (labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(wanted).alias("wanted"))
            .orderBy(drawn, "doc_id").limit(size)
            .select("doc_id", "wanted", (F.pmod(drawn, F.lit(4)) == 0).alias("tests")))


def fit_ratio(docs: DataFrame, sample: DataFrame) -> np.ndarray:
    """Logarithm of how much likelier each bucket is in wanted text than in all text; 0 where the
    difference may be chance."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text, wanted in zip(t.texts_of(batch), batch.column("learns").to_pylist(),
                                    strict=True):
                found = buckets(text)
                np.add.at(raw, found, 1)
                if wanted:
                    np.add.at(target, found, 1)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]),
                                          pa.array(target[seen])], names=["b", "raw", "target"])

    marked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left").select(
        "text", F.expr("wanted AND NOT tests").alias("learns"))
    counts = (marked.mapInArrow(count, "b long, raw long, target long").groupBy("b")
              .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).checkpoint())
    raw, target = counts.agg(F.sum("raw"), F.sum("target")).first()
    expected = F.col("raw") * ((target or 0) / (raw or 1))
    # Only buckets that tell something leave the cluster.
    rows = (counts.withColumn("expected", expected)
            .where(F.abs(F.col("target") - F.col("expected")) > DEVIATIONS * F.sqrt(F.col("expected") + 1))
            .select("b", F.log((F.col("target") + PRIOR) / (F.col("expected") + PRIOR)).alias("ratio"))
            .toPandas())
    log_ratio = np.zeros(BUCKETS)
    log_ratio[rows["b"]] = rows["ratio"]
    return log_ratio


def log_weight(docs: DataFrame, log_ratio: np.ndarray):
    """A function of a text column: the logarithm of each text's weight; 0 for a text without
    words."""
    shared = docs.sparkSession.sparkContext.broadcast(log_ratio)

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        ratio = shared.value
        return pa.array([float(ratio[buckets(text or "")].sum()) for text in texts.to_pylist()],
                        pa.float64())

    return weigh


def gumbel(doc_id: str = "doc_id"):
    """Gumbel noise that depends on the id alone, so a task that runs again draws the same."""
    uniform = (F.pmod(F.xxhash64(doc_id, F.lit(SEED + 1)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_highest(values: DataFrame, k: int) -> float:
    """The k-th highest value of the only column of ``values``, without sorting it: the range
    that holds it is cut in 4096 parts until it holds no other value."""
    name = values.columns[0]
    low, high = values.agg(F.min(name), F.max(name)).first()
    if low is None or k <= 0:
        return float("inf")
    while low < high:
        width = (high - low) / 4096
        part = F.least(F.floor((F.col(name) - low) / width), F.lit(4095))
        inside = values.where(F.col(name).between(low, high))
        counts = inside.groupBy(part.alias("p")).agg(
            F.count("*").alias("n"), F.min(name).alias("low"), F.max(name).alias("high")).collect()
        for row in sorted(counts, key=lambda row: -row["p"]):
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
        else:
            return low
    return low


def fit_selector(docs: DataFrame, labels: DataFrame) -> tuple[Selector, DataFrame]:
    """The selector for ``docs(doc_id, text)``, and ``(doc_id, log_weight, noisy)`` of each row.

    How many documents to draw follows from labelled documents that the model did not see: as
    many as have a weight above the value that parts wanted from unwanted ones best. Without
    such documents all are drawn."""
    checkpoint_root(docs.sparkSession)
    t.use_short_batches(docs.sparkSession)
    sample = labelled_sample(labels).checkpoint()
    log_ratio = fit_ratio(docs, sample)
    weighed = (docs.select("doc_id", log_weight(docs, log_ratio)("text").alias("log_weight"))
               .withColumn("noisy", F.col("log_weight") + gumbel()).checkpoint())
    tests = weighed.join(F.broadcast(sample.where("tests")), "doc_id").select(
        "log_weight", "wanted").toPandas().sort_values("log_weight", ignore_index=True)
    if not tests["wanted"].any():
        return Selector(log_ratio, float("-inf")), weighed
    gain = np.concatenate([[0], np.where(tests["wanted"], -PRICE, 1).cumsum()])
    rejects = int(gain[:-1].argmax())  # never all of them
    if not rejects:
        return Selector(log_ratio, float("-inf")), weighed
    edge = (tests["log_weight"][rejects - 1] + tests["log_weight"][rejects]) / 2
    k = weighed.where(F.col("log_weight") >= float(edge)).count()
    return Selector(log_ratio, kth_highest(weighed.select("noisy"), k)), weighed


def drawn_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(doc_id, log_weight, kept)`` for every document: its log weight, and whether it is drawn.

    A null or empty text has the log weight 0; rows that repeat an id share their noise."""
    selector, weighed = fit_selector(t.read_documents(spark, base_dir),
                                     spark.read.parquet(f"{base_dir}/labels.parquet"))
    return weighed.select("doc_id", "log_weight",
                          (F.col("noisy") >= selector.threshold).alias("kept"))


def keep_drawn(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The rows of ``docs`` that are drawn, with their columns as they are.

    A null or empty text weighs as much as one that resembles neither kind; rows that repeat an id
    share their noise. An empty table gives an empty result."""
    selector, _ = fit_selector(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    weigh = log_weight(docs, selector.log_ratio)
    return docs.where(weigh("text") + gumbel() >= selector.threshold)
