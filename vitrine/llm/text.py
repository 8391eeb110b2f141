"""What the corpus operators share: reading documents, words, and objects kept by a worker."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Entries that a per-worker lookup table may gain before it starts anew (about 200 bytes each).
CACHE_ENTRIES = 250_000

#: Rows handed to Python at once. Texts can be long, so it is less than Spark's default.
BATCH_ROWS = 1000

_KEPT: dict[str, tuple[Any, Any]] = {}


def use_short_batches(spark: SparkSession) -> None:
    """Bound what a Python worker holds at once, for the rest of the session."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def kept_by_worker(kind: str, build: Callable[[], Any], version: Any = None) -> Any:
    """``build()``, made once in each Python worker and reused by its later tasks. A worker
    keeps one object of a kind: another ``version`` takes its place."""
    if kind not in _KEPT or _KEPT[kind][0] != version:
        _KEPT[kind] = (version, build())
    return _KEPT[kind][1]


def words(text: str) -> list[bytes]:
    """The text's words as UTF-8: runs of characters other than space, tab, line feed,
    vertical tab, form feed and carriage return. No other character separates words."""
    return text.encode().split()


def lower_words(text: str) -> list[bytes]:
    """``words`` with A to Z in lower case; other letters keep their case."""
    return text.encode().lower().split()


def all_lower_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The ``lower_words`` of all texts in a row, and the number of each word's text."""
    found = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    some = pc.not_equal(found.flatten(), "")
    return (found.flatten().filter(some).cast(pa.binary()),
            pc.list_parent_indices(found).filter(some).to_numpy())


def hash_words(found: list[bytes]) -> np.ndarray:
    """64-bit hashes of words, equal in every worker."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def texts_of(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """A text column as Python strings; a null is an empty text."""
    return [text or "" for text in batch.column(name).to_pylist()]


def map_batches(df: DataFrame, make: Callable[[pa.RecordBatch], dict[str, Any]],
                schema: str) -> DataFrame:
    """``make(batch)`` for every Arrow batch of ``df``; it returns the columns of ``schema``."""
    use_short_batches(df.sparkSession)
    target = StructType.fromDDL(schema)
    names = target.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(target)
        for batch in batches:
            columns = make(batch)
            yield pa.RecordBatch.from_arrays(
                [columns[n] if isinstance(columns[n], pa.Array)
                 else pa.array(columns[n], type=arrow.field(n).type) for n in names], names=names)

    return df.mapInArrow(run, target)


def empty_as_blank(df: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and ``text`` alone, so that no other column can clash; a null text is empty."""
    return df.select(*keep, F.coalesce("text", F.lit("")).alias("text"))


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows of ``counts(n, ...)`` with the highest ``n``, at most ``limit``: all from some
    frequency on. A sort with a limit would send that many rows of every partition to one place."""
    level = F.floor(8 * F.log2("n"))
    lowest, size = math.inf, 0
    # At most 8 * 64 levels.
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        size += row["count"]
        if size > limit:
            break
        lowest = row["level"]
    return counts.where(level >= F.lit(float(lowest)))
