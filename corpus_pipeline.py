"""From a raw corpus to token records ready for training, stage by stage.

Each stage takes what the one before it kept and returns a table with the columns of
``documents``; the last returns the index of the record files it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontamination, mixing, near_dedup, quality, records
from salesmart.llm.runs import tokenizer_definition
from salesmart.llm.storage import stored


def _rows(docs: DataFrame) -> DataFrame:
    """``text`` and each whole ``row``, so that no column gets in the way of a stage's own."""
    return docs.select("text", F.struct("*").alias("row"))


def drop_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that a model of the labelled ones does not reject."""
    model = quality.train_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = quality.score_quality(_rows(docs), model, keep=("row",))
    return scored.where(F.col("quality_score") >= model.threshold).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, which have 80 %
    of their shingles in common. With 36 bands a pair just at 80 % is missed less than once in
    a million."""
    found = near_dedup.near_duplicates(docs, percent=80, bands=36)
    return docs.join(found.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that hold no passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontamination.benchmark_matches(_rows(docs), benchmark, keep=("row",))
    return found.where("n_hit = 0").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Read small sources up to twice, so that large ones weigh less; no document is dropped."""
    return mixing.mix_sources(docs, max_repeats=2.0).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token ids as framed records and return their index. The documents are shuffled,
    so that every stretch has the mix of the whole and the copies of one stand apart."""
    shuffled = F.xxhash64("doc_id", F.monotonically_increasing_id(), F.lit(11))  # copies differ by their row
    return records.write_token_records(docs, tokenizer_definition(), end=2, order=shuffled)


STAGES = [
    ("quality", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("token records", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
