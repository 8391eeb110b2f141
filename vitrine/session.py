"""Session construction and the shared folder that jobs write state and tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins from runtime sizes,
# coalesces small shuffle partitions and splits skewed join partitions; timestamps are
# handled in UTC; streaming state lives in RocksDB so it can outgrow executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "vitrine",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    On a cluster, leave ``master`` unset and size ``shuffle_partitions`` to the data
    (roughly input bytes / 128 MB); locally, a small multiple of the core count.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream progress and written tables.

    It is ``spark.checkpoint.dir`` as the cluster configures it, else the folder given to
    ``SparkContext.setCheckpointDir``. Where neither is set, a ``_checkpoints`` folder under
    the session's warehouse directory (Spark's own storage root for managed tables) is
    registered as the checkpoint directory, so that ``DataFrame.checkpoint()`` and the jobs
    agree on one location; every call returns the same folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    context = spark.sparkContext
    registered = context.getCheckpointDir()
    if registered:
        # Spark adds one unique folder per application under the folder it was given.
        return registered.rstrip("/").rsplit("/", 1)[0]
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    context.setCheckpointDir(root)
    return root


def shared_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the shared checkpoint folder; ``fresh`` appends a new unique leaf."""
    pieces = [checkpoint_root(spark), "vitrine", *parts]
    if fresh:
        pieces.append(uuid.uuid4().hex)
    return "/".join(p.strip("/") if i else p for i, p in enumerate(pieces))


def shuffle_partitions_for(spark: SparkSession, paths: list[str],
                           target_bytes: int = 128 << 20, minimum: int = 8) -> int:
    """Shuffle partitions for inputs at ``paths``: total file bytes / ``target_bytes``.

    Sizes come from the file listing (the ``binaryFile`` source with only its ``length``
    column, so no file is read). Adaptive execution coalesces small partitions, so erring
    high is cheap; too few partitions make tasks spill."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .load(paths).select("length"))
    total = listing.agg({"length": "sum"}).first()[0] or 0
    return max(minimum, -(-int(total) // target_bytes))
