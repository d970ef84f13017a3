"""Each operator applied to its whole stored table with production parameters. Every
function takes the session and the folder of the tables and returns one row per row of
its table, with digests of what the operator produced."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (collocations, decontamination, embedding_dedup, mixing, near_dedup, pii, quality, quality_rules, records,
                           sharding, substring_dedup, suffix_tree_lm, whitening)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of 20 words or more that stand earlier in
    the corpus are removed."""
    kept = substring_dedup.remove_repeated_passages(_table(spark, data_dir, "documents"), length=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of ten words or more of which benchmark items."""
    found = decontamination.benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), length=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "longest", "longest_at", "longest_item")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model of labelled documents; a fifth of the
    documents is held out of training."""
    docs, held_out = _table(spark, data_dir, "documents"), _fold(F.col("doc_id"), 5) == 0
    model = quality.train_quality(docs, _table(spark, data_dir, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= model.threshold).cast("int").alias("predicted"))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put the documents into eight contiguous shards of nearly equal bytes."""
    placed = sharding.balanced_shards(_table(spark, data_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def tokenizer_definition(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A tokenizer's JSON text, from ``folder`` or else the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text()


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to record files, read the files back and check them."""
    index = records.write_token_records(_table(spark, data_dir, "documents"), tokenizer_definition(), end=2)
    return records.read_token_records(index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training order of all documents, with small sources read up to twice as often as
    the largest."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"), max_repeats=2.0)
    return mixed.select("doc_id", "source", "mix_epoch", "mix_order")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles; one of each is kept."""
    found = near_dedup.near_duplicates(_table(spark, data_dir, "documents"), percent=85, length=5)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more; one of each is kept."""
    found = embedding_dedup.similar_vectors(_table(spark, data_dir, "embeddings"), threshold=0.93)
    kept = F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))
    return found.select("vec_id", "n_links", "component_id", kept.alias("kept"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, or words that give it away."""
    found = pii.find_personal_data(_table(spark, data_dir, "documents"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in pii.KINDS),
                        F.sha2(pii.written(of(*pii.KINDS)), 256).alias("base_sha256"), pii.written(F.col("spans")).alias("spans"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a suffix tree; a seventh of the documents is held out."""
    held_out = _fold(F.col("doc_id"), 7) == 2
    scored = suffix_tree_lm.score_texts(_table(spark, data_dir, "documents").withColumn("learn", ~held_out))
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four directions in which embeddings vary most, one row each."""
    white = whitening.whiten(_table(spark, data_dir, "embeddings"), components=4)
    return white.select("*", F.posexplode(F.arrays_zip("whitened", "explained"))).select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"),
        "col.whitened", "col.explained", "identity_error")


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language that hold together best."""
    found = collocations.mine_collocations(_table(spark, data_dir, "documents"), threshold=10, longest=3, top=2000, covered=50)
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("count").alias("a"), F.col("left_count").alias("l"),
                        F.col("right_count").alias("r"), F.col("total").alias("n"), "score")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents break a quality rule, with the counts behind the verdict."""
    judged = quality_rules.apply_rules(_table(spark, data_dir, "documents"))
    base_failed = F.expr(f"{quality_rules.RULES['short']} or {quality_rules.RULES['repeats']}")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"), "rejected_by")
