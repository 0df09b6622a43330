"""Cleaning and packing of a document corpus for language-model training, in five stages.

``run(spark, root)`` applies ``STAGES`` to the table ``documents`` below ``root``.  Each stage takes
what the one before has kept, and its result is written before the next one reads it.  All stages but
the last return the columns of ``documents``; the last one returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.llm import stages
from dockflow.session import saved

STAGES = [
    ("quality rules", stages.apply_quality_rules),
    ("quality classifier", stages.apply_quality_model),
    ("exact dedup", stages.drop_exact_duplicates),
    ("near dedup", stages.drop_near_duplicates),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
