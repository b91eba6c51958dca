"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder with
the other tables. ``run`` writes every stage's result as Parquet below the shared checkpoint
folder and reads it back, so a lost executor never costs more than one stage.

Null and empty texts are documents like others: the classifier scores them, and those that stay form one
group of copies. Repeated rows are copies too, so one of them stays. Ties go to the smaller ``doc_id``.
Columns that a stage does not know pass through all but the last. No documents give no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera import workspace
from tessera.llm import decontamination, mixing, packing, quality, simhash


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return simhash.keep_first(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that repeat benchmark texts."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in the order of the source mix, and keep their places in it."""
    return mixing.in_order(mixing.mix(docs, mixing.tempered_weights(docs)))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the documents into packed token ids, numbered along the source mix.

    Files are not read back in the order they were written, so the places restore it.
    """
    return packing.numbered(packing.packed(mixing.in_order(docs)))


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", decontaminated),
    ("source mix", mixed),
    ("packed token ids", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = workspace.new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
