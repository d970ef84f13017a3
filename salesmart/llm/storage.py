"""Intermediate tables in the folder that all executors share, and order-preserving blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, which cuts its lineage: a lost
    executor then costs a read, not the work behind the table."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _range_of(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at or below ``value``: a binary search in
    built-in expressions. Null gives 0."""
    if not bounds:
        return F.lit(0)
    table = F.lit(bounds).cast("array<bigint>")
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    step_down = lambda at, step: at + F.when(
        (at + step <= len(bounds)) & (F.get(table, at + step - 1) <= value), step).otherwise(F.lit(0))
    return F.aggregate(F.lit(steps).cast("array<int>"), F.lit(0), step_down)


def with_blocks(docs: DataFrame, block_bytes: int, at_least: int = 24) -> DataFrame:
    """Add ``block``: ranges of ascending doc_id with about ``block_bytes`` of text each.

    A document of a lower block has a lower doc_id, and rows of one doc_id share a block.
    Quantiles of doc_id cut the corpus finely; neighbours are then joined up to the wanted
    size, so that only a single document can make a block much larger. ``at_least`` blocks
    keep a small corpus parallel."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(64)
    total, = docs.agg(F.sum(size)).first()
    wanted = max(at_least, -(-(total or 0) // block_bytes))
    shares = [i / (4 * wanted) for i in range(1, 4 * wanted)]
    cuts, = docs.agg(F.percentile_approx("doc_id", shares, 40 * wanted)).first()
    cuts = sorted(set(cuts or []))
    fine = docs.groupBy(_range_of(F.col("doc_id"), cuts).alias("part")).agg(F.sum(size).alias("bytes"))
    bounds, filled = [], 0
    for part, count in sorted(fine.collect()):
        if filled and filled + count > (total or 0) / wanted:
            bounds.append(cuts[part - 1])
            filled = 0
        filled += count
    return docs.withColumn("block", _range_of(F.col("doc_id"), bounds))
