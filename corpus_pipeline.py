"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns what the next one reads. Results
are written as Parquet between stages, so a stage starts from stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm.near_copies import keep_one_of_each
from vitrine.llm.packing import pack_documents
from vitrine.llm.personal_data import hide_personal_data
from vitrine.llm.quality import keep_good
from vitrine.llm.resampling import keep_drawn
from vitrine.llm.text import read_documents
from vitrine.session import shared_dir

STAGES = [
    ("quality rules", keep_good),
    ("quality classifier", keep_drawn),
    ("near copies", keep_one_of_each),
    ("personal data", hide_personal_data),
    ("packing", pack_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``base_dir``."""
    docs = read_documents(spark, base_dir)
    folder = shared_dir(spark, "corpus", fresh=True)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
