"""Readers for the Parquet tables, always under their declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``base_dir`` (one ``<name>.parquet`` per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference, so scans prune columns)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def index_range(spark: SparkSession, n: int) -> DataFrame:
    """Integers ``0 .. n-1`` as column ``pos`` (BIGINT), generated without a scan."""
    return spark.range(n).toDF("pos")


def require(df: DataFrame, message, broken) -> DataFrame:
    """Fail the job at action time if any row satisfies ``broken``; otherwise pass rows on.

    The check is a scalar subquery over all of ``df``, which runs before the rows are read. So
    it sees every row, whatever filter a caller adds, and raises with ``message`` (a string or
    a Column naming the row and rule) before any result row is returned.
    """
    text = F.lit(message) if isinstance(message, str) else message
    raised = df.agg(F.max(F.when(broken, F.raise_error(text)).cast("string"))).scalar()
    return df.where(raised.isNull())


def load_catalog(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                 required: Sequence[str] | None = None,
                 enums: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Read ``path`` (Parquet or JSON) under ``schema`` and fail the job at action time if
    any row has a null in a ``required`` column (all columns by default) or a value outside
    its ``enums`` list. Readers ignore NOT NULL in declared schemas, hence the check.
    The error names the first broken rule of the offending row."""
    df = spark.read.schema(schema).format(fmt).load(path)
    required = list(required) if required is not None else [f.name for f in schema.fields]
    checks = [F.when(F.col(c).isNull(), F.lit(f"missing:{c}")) for c in required]
    for column, allowed in (enums or {}).items():
        checks.append(F.when(~F.col(column).isin(*allowed), F.lit(f"bad_{column}")))
    reason = F.coalesce(*checks, F.lit(None).cast("string"))
    return require(df, F.concat(F.lit(f"{path}: row breaks rule "), reason), reason.isNotNull())
