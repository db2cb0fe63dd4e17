"""From raw documents to training sequences, stage by stage.

``python corpus_pipeline.py FOLDER OUTPUT`` runs all stages over the tables in FOLDER.  Every
stage reads what the one before it wrote, so a failed run can go on from the last table.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetron.llm.boilerplate import drop_boilerplate
from telemetron.llm.decontamination import CONTAMINATION_COLUMNS, find_contamination
from telemetron.llm.near_duplicates import drop_near_duplicates
from telemetron.llm.packing import pack_documents
from telemetron.llm.toxicity import is_toxic, score_toxicity, train_toxicity
from telemetron.session import build_session, scratch_path


#: Columns that the operators add to documents.
ADDED = {"toxicity", "n_dropped", *CONTAMINATION_COLUMNS}


def _set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with its own columns of ADDED names renamed, so that no operator replaces their values."""
    return docs.select(*(F.col(name).alias(f"__own_{name}" if name.lower() in ADDED else name) for name in docs.columns))


def _as_before(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``found`` with the columns of ``docs`` under their names."""
    return found.select(*(F.col(f"__own_{name}" if name.lower() in ADDED else name).alias(name) for name in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold of their language, by a classifier trained on the labels."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    own = _set_aside(docs)
    return _as_before(score_toxicity(own, model, keep=own.columns).where(~is_toxic(model)), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that their source repeats; copies of a document do not count as repeats."""
    left = (drop_boilerplate(_set_aside(docs), count_copies=False)
            .withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))))
    return _as_before(left, docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    own = _set_aside(docs)
    found = find_contamination(own, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), keep=tuple(own.columns))
    return _as_before(found.where("n_hit = 0"), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in full training sequences, similar documents together."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_texts),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` of a folder; each result is written to the shared folder and reread."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = scratch_path(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(folder)
        docs = spark.read.parquet(folder)
    return docs


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
