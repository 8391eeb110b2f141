"""Quality rules whose cutoffs carry a guarantee against false rejection.

Each rule rejects texts in which some share (of symbols, repeated lines, ...) passes a cutoff.
Labelled documents that are good set the cutoffs, for each language that has enough of them
apart, and for all others together. For a cutoff, the
hypothesis "it rejects more than ``risk`` of the good documents" is tested with the exact
binomial distribution. Cutoffs are tested from the mildest on, until one fails; the error level
is split among the rules and languages, so with probability 1 - ``error`` every chosen cutoff
keeps its promise.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vitrine.llm import text as t
from vitrine.session import checkpoint_root

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACES = b" \t\n\x0b\x0c\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_capitals")
#: What each rule looks at, as a share from 0 to 1 of which more is worse.
RULES = {
    "symbols": "n_symbols / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "capitals": "n_capitals / word_chars",
}
BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
#: Good documents a language may lose by all rules together, and the chance to be wrong.
RISK = 0.02
ERROR = 0.05
#: Cutoffs are multiples of 1 / STEPS.
STEPS = 200
#: Bad documents that a rule must catch for each good one it loses.
PRICE = 20


def repeated_words(found: list[bytes]) -> int:
    """Words that stand in a window of three words found twice or more in the text."""
    windows = list(zip(found, found[1:], found[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    again = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    marked = np.zeros(len(found), bool)
    for shift in range(3):
        marked[shift:shift + len(windows)] |= again
    return int(marked.sum())


def measure_text(text: str) -> tuple[int, ...]:
    """The MEASURES of one text. A line counts if it has a word."""
    encoded = text.encode()
    found = encoded.split()
    lines = [line for line in encoded.split(b"\n") if line.strip()]
    without = lambda drop: len(encoded) - len(encoded.translate(None, drop))
    return (len(found), len(text) - without(SPACES), without(SYMBOLS),
            len(lines) - len(set(lines)), repeated_words(found), len(lines), without(CAPITALS))


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measures(texts: pa.Array) -> pa.Array:
    """The MEASURES of each text; a null text has no words."""
    rows = np.array([measure_text(text or "") for text in texts.to_pylist()],
                    np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], MEASURES)


def lower_tail(trials: int, hits: int, chance: float) -> float:
    """Probability of at most ``hits`` successes in ``trials`` of the given ``chance``."""
    if hits >= trials:
        return 1.0
    terms = [math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
             + k * math.log(chance) + (trials - k) * math.log1p(-chance) for k in range(hits + 1)]
    top = max(terms)
    return min(1.0, math.exp(top) * math.fsum(math.exp(x - top) for x in terms))


def choose_cutoff(good: np.ndarray, bad: np.ndarray, risk: float, error: float) -> int:
    """The step past which a rule rejects, from the labelled documents at each step. Only
    cutoffs that pass the test count; of these, the one that gains most."""
    total, best, chosen = int(good.sum()), 0, len(good) - 1
    lost = caught = 0
    for step in range(len(good) - 1, 0, -1):
        lost, caught = lost + int(good[step]), caught + int(bad[step])
        if lost > risk * total or lower_tail(total, lost, risk) > error:
            break
        if caught - PRICE * lost > best:
            best, chosen = caught - PRICE * lost, step - 1
    return chosen


def least_labels(risk: float, error: float) -> int:
    """Good documents that a language needs to have cutoffs of its own if no other one has."""
    return math.ceil(math.log(error / (2 * len(RULES))) / math.log1p(-risk / len(RULES)))


def large_enough(sizes: list[int], risk: float, error: float) -> int:
    """How many of the largest groups, with ``sizes`` good documents in falling order, can pass
    the test if each has cutoffs of its own and one more group has the others."""
    fits = (lower_tail(size, 0, risk / len(RULES)) <= error / ((number + 2) * len(RULES))
            for number, size in enumerate(sizes))
    return next((number for number, fit in enumerate(fits) if not fit), len(sizes))


def steps(rule: str):
    """A rule's share as a whole number of steps, rounded up; 0 where there is nothing to share."""
    return F.least(F.ceil(F.coalesce(F.expr(RULES[rule].replace(" / ", f" * {STEPS} / nullif(")
                                            + ", 0)"), F.lit(0))), F.lit(STEPS)).cast("int")


def fit_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = RISK,
                error: float = ERROR, base_failed: str = BASE_FAILED) -> DataFrame:
    """``(lang, symbols, repeated_lines, ...)``: for each language, the steps that a document
    may reach under each rule. The row with a null ``lang`` is for all other languages.

    ``measured(doc_id, lang, MEASURES)``, ``labels(doc_id, quality)``; a quality of 1 is good,
    null is ignored. Without enough labels no cutoff passes, and the rules reject nothing."""
    spark = measured.sparkSession
    checkpoint_root(spark)
    judged = (measured.where(f"NOT ({base_failed})")
              .join(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id")
              .select("lang", "quality", F.explode(F.create_map(
                  *[x for rule in RULES for x in (F.lit(rule), steps(rule))])).alias("rule", "step"))
              .groupBy("lang", "rule", "step")
              .agg(F.count_if(F.col("quality") == 1).alias("good"),
                   F.count_if(F.col("quality") != 1).alias("bad")).checkpoint())
    # Every document has a step under each rule, so one rule counts them. Only languages that could
    # pass the test beside the pooled ones are looked at: those with about a thousand good labels.
    sizes = (judged.where(F.col("rule") == next(iter(RULES))).where("lang IS NOT NULL")
             .groupBy("lang").agg(F.sum("good").alias("n"))
             .where(F.col("n") >= least_labels(risk, error)).collect())
    sizes.sort(key=lambda row: (-row["n"], row["lang"]))
    own = [row["lang"] for row in sizes[:large_enough([row["n"] for row in sizes], risk, error)]]
    pooled = judged.withColumn("lang", F.when(F.col("lang").isin(own), F.col("lang")))
    # Languages * rules * (STEPS + 1) rows at most, whatever the number of documents.
    counts = {(lang, rule): np.zeros((2, STEPS + 1), int) for lang in [*own, None] for rule in RULES}
    for row in pooled.groupBy("lang", "rule", "step").agg(
            F.sum("good").alias("good"), F.sum("bad").alias("bad")).toLocalIterator():
        counts[row["lang"], row["rule"]][:, row["step"]] += (row["good"], row["bad"])
    rows = [(lang, *(choose_cutoff(*counts[lang, rule], risk / len(RULES), error / len(counts))
                     for rule in RULES)) for lang in [*own, None]]
    return spark.createDataFrame(rows, "lang string, " + ", ".join(f"{r} int" for r in RULES))


def judge(measured: DataFrame, cutoffs: DataFrame, base_failed: str = BASE_FAILED) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``."""
    pooled = cutoffs.where("lang IS NULL").first()
    # One row for each language that has cutoffs of its own.
    own = F.broadcast(cutoffs.where("lang IS NOT NULL").select("lang", F.struct(*RULES).alias("own")))
    passes = F.lit(True)
    for rule in RULES:
        passes &= steps(rule) <= F.coalesce(F.col("own")[rule], F.lit(pooled[rule]))
    return (measured.join(own, "lang", "left").withColumn("base_failed", F.expr(base_failed))
            .withColumn("kept", ~F.col("base_failed") & passes).drop("own"))


def measure(docs: DataFrame) -> DataFrame:
    """``(doc_id, lang, MEASURES)`` for every row of ``docs(doc_id, lang, text)``."""
    t.use_short_batches(docs.sparkSession)
    return docs.select("doc_id", "lang", measures("text").alias("m")).select("doc_id", "lang", "m.*")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document, whether it fails the base rule, and whether it is kept.

    A null text has no words and fails the base rule; repeated rows are judged alike; documents
    of an unknown language follow the pooled cutoffs."""
    checkpoint_root(spark)
    measured = measure(t.read_documents(spark, base_dir)).checkpoint()
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return judge(measured, fit_cutoffs(measured, labels)).select(
        "doc_id", *MEASURES[:5], "base_failed", "kept")


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns as they are.

    The cutoffs alone decide: the base rule would reject every short text, good ones too. A null or
    empty text breaks no rule and stays; repeated rows are judged alike; an empty table stays empty."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    cutoffs = fit_cutoffs(measure(docs), labels, base_failed="false")
    # Whole rows are carried along in one column, so no name of theirs can clash.
    measured = docs.select(F.struct("*").alias("row"), "lang", measures("text").alias("m"))
    return judge(measured.select("row", "lang", "m.*"), cutoffs, "false").where("kept").select("row.*")
