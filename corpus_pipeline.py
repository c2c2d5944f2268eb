"""From raw documents to a training mix: toxicity, near duplicates, benchmark passages, secrets, source weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docshift.llm.decontamination import without_benchmark_text
from docshift.llm.mixing import mixed
from docshift.llm.secrets import mask_secrets
from docshift.llm.simhash import without_near_duplicates
from docshift.llm.toxicity import train_toxicity, without_toxic
from docshift.session import scratch_path
from docshift.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely ordinary than toxic, by a model of the labelled ones."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return without_toxic(docs, train_toxicity(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return without_benchmark_text(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets masked."""
    return mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents repeated or left out to meet their source's weight, dealt out among shards."""
    return mixed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each result is written to the shared folder, where the next stage reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
