"""A training corpus from raw documents: drop toxic and poor texts, then near-duplicates, and pack the rest.

Each stage takes (spark, docs, tables folder) and works on all rows that the one
before it kept. ``run`` stores every stage's result and reads it back, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.near_duplicates import one_of_each
from starlens.llm.packing import pack_by_length
from starlens.llm.quality import fit_quality
from starlens.llm.queries import quality_ratings
from starlens.llm.tokens import default_tokenizer, with_token_counts
from starlens.llm.toxicity import fit_toxicity
from starlens.plans.workspace import run_folder


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under 0.7 for toxicity."""
    model = fit_toxicity(docs, _labels(spark, sf_dir))
    return docs.where(model.score(F.col("text")) < 0.7)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely well written than not."""
    model = fit_quality(docs, quality_ratings(_labels(spark, sf_dir)), grades=3)
    return docs.where(model.grade(F.col("text"))["p_wanted"] >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents' tokens in padded batches."""
    return pack_by_length(with_token_counts(docs, "text", "doc_id", default_tokenizer()))


STAGES = [("toxicity", drop_toxic), ("quality", drop_poor), ("near_duplicates", drop_near_duplicates), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed sequences."""
    docs, folder = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
