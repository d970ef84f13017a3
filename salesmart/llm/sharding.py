"""Contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored
from salesmart.llm.text import in_order


def balanced_shards(docs: DataFrame, shards: int, partitions: int | None = None) -> DataFrame:
    """Cut ``docs(doc_id, text)``, in order of doc_id, into ``shards`` runs of equal bytes.

    Returns ``doc_id, size, text_crc32, shard, slot``. ``size`` is the text's UTF-8 bytes
    plus one for a separator; a document belongs to the shard in which its middle byte
    lies, so no shard is off its target by more than one document. ``slot`` numbers a
    shard's documents from 0.

    The texts are measured where they are read; only ids, sizes and checksums are sorted.
    Each sorted partition's totals then give the global position at which it starts, so no
    task sees more than one partition. Null and empty texts have size 1, a null doc_id
    sorts first, repeated rows each take a slot of their own, other columns are ignored, and
    an empty table gives an empty result."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    parts = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = stored(sized.repartitionByRange(parts, "doc_id", "text_crc32")
                     .sortWithinPartitions("doc_id", "text_crc32")
                     .withColumn("part", F.spark_partition_id()), "sizes")
    totals = ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).orderBy("part").collect()
    total = sum(t.bytes for t in totals)
    starts = dict(zip((t.part for t in totals), accumulate([0] + [t.bytes for t in totals])))

    def place(key: tuple, table: pa.Table) -> pa.Table:
        table = in_order(table, "doc_id", "text_crc32")
        size = table["size"].to_numpy()
        middle = starts[key[0].as_py()] + np.cumsum(size) - size + size // 2
        shard = np.minimum(middle * shards // total, shards - 1)
        rank = np.arange(len(shard)) - np.searchsorted(shard, shard)
        return table.append_column("shard", pa.array(shard, pa.int32())).append_column("slot", pa.array(rank, pa.int64()))

    placed = ordered.groupBy("part").applyInArrow(
        place, "doc_id long, size long, text_crc32 long, part int, shard int, slot long")
    # Where a shard starts before a partition, its slots go on from the partitions before.
    counts = placed.groupBy("part", "shard").agg(F.count("*").alias("rows")).collect()
    before, running = {}, {}
    for part, shard, rows in sorted(counts):
        before[part, shard] = running.get(shard, 0)
        running[shard] = running.get(shard, 0) + rows
    ahead = docs.sparkSession.createDataFrame(
        [(p, s, n) for (p, s), n in before.items()], "part int, shard int, ahead long")
    return placed.join(F.broadcast(ahead), ["part", "shard"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("ahead")).alias("slot"))
