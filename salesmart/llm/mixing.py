"""Mix sources to tempered weights and lay their documents out for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

BLOCKS = 1024  # per source; a power of two, so that every odd factor permutes them
_TRIES = 32


def temper(shares: DataFrame, max_repeats: float | None = None, entropy: float | None = None) -> float:
    """The exponent in [0, 1] that turns ``shares(share)`` into weights ``share ** exponent``.

    With ``max_repeats`` it is the flattest choice under which no source is repeated more
    often than that while the least repeated one is read once; with ``entropy`` it is the one
    closest to the natural shares whose weights have that part of the highest possible
    entropy. Both fall as the exponent rises, so the interval around the answer is cut down
    by testing several exponents in one aggregate; sources are never collected."""
    if (max_repeats is None) == (entropy is None):
        raise ValueError("give either max_repeats or entropy")
    share = F.col("share")

    def measure(a: float) -> Column:
        if max_repeats is not None:
            return F.max(F.pow(share, F.lit(a - 1))) / F.min(F.pow(share, F.lit(a - 1)))
        total = F.sum(F.pow(share, F.lit(a)))
        return (F.log(total) - F.sum(F.pow(share, F.lit(a)) * F.log(share) * a) / total) / F.log(F.count("*"))

    target, low, high = max_repeats if entropy is None else entropy, 0.0, 1.0
    for _ in range(4):
        tries = [low + (high - low) * i / _TRIES for i in range(_TRIES + 1)]
        found = shares.agg(*(measure(a).alias(f"m{i}") for i, a in enumerate(tries))).first()
        above = sum(1 for x in found if x is not None and x >= target)
        if above == 0:  # even the flattest weights are below the target
            return tries[0]
        low, high = tries[above - 1], tries[min(above, _TRIES)]
    return high if entropy is None else low


def _turn(block: Column, epoch: Column) -> Column:
    """Where a block stands in the order of one epoch: another permutation for each."""
    return F.pmod(block * (epoch * 74 + 37) + epoch * 389, F.lit(BLOCKS))


def mix_sources(docs: DataFrame, max_repeats: float | None = None, entropy: float | None = None,
                budget: int | None = None, seed: int = 11) -> DataFrame:
    """Repeat or thin the documents of ``docs(doc_id, text, source, ...)`` until each source's
    part of all tokens (words, and one end mark a document) is its tempered weight.

    ``budget`` is the number of tokens wanted; by default the fewest that read every document
    at least once, so that nothing is dropped. The result has the columns of ``docs``, then
    ``mix_epoch``, the copy's number from 0, and ``mix_order``, its place in training order
    between 0 and 1: sorted by it, every stretch has the mix of the whole.

    A source's documents fall into 1024 pseudo-random blocks. Whole epochs read all of them,
    each in an order of its own; a last one reads blocks while the source's budget lasts, so a
    source misses its weight by less than a block. Only block totals are shuffled, not texts.

    Null texts are one end mark, documents of a null source form a source of their own,
    repeated rows are kept as they are, and an empty table stays empty. Earlier columns
    ``mix_epoch`` and ``mix_order`` are replaced; others may have any name."""
    docs = docs.drop("mix_epoch", "mix_order")
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)) + F.lit(1)
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int")
    blocks = stored(docs.groupBy(F.col("source").alias("mix_source"), block.alias("mix_block"))
                    .agg(F.sum(tokens).alias("tokens")), "blocks")
    total, = blocks.agg(F.sum("tokens")).first()
    shares = stored(blocks.groupBy("mix_source").agg(F.sum("tokens").alias("tokens"))
                    .select("mix_source", "tokens", (F.col("tokens") / F.lit(total)).alias("share")), "shares")
    exponent = temper(shares, max_repeats, entropy)
    weight = F.pow("share", F.lit(exponent))
    weights, least = shares.agg(F.sum(weight), F.max(F.col("tokens") / weight)).first()
    wanted = least if budget is None else budget / (weights or 1)
    plan = shares.select("mix_source", F.round(weight * F.lit(wanted) / F.col("tokens"), 9).alias("reads")) \
        .withColumn("whole", F.floor("reads").cast("int"))
    # The last, partial epoch: blocks in its order while more than half of one fits.
    order = Window.partitionBy("mix_source").orderBy(_turn(F.col("mix_block"), F.col("whole")))
    source_total = F.sum("tokens").over(Window.partitionBy("mix_source"))
    fits = F.sum("tokens").over(order) - F.col("tokens") / 2 < (F.col("reads") - F.col("whole")) * source_total
    same = F.col("s.mix_source").eqNullSafe(F.col("b.mix_source"))
    plan = stored(blocks.alias("b").join(plan.alias("s"), same)
                  .select("b.mix_source", "mix_block", "tokens", "reads", "whole")
                  .select("mix_source", "mix_block", "reads", "whole", fits.alias("fits"))
                  .groupBy("mix_source").agg(
                      F.first("reads").alias("reads"), F.first("whole").alias("whole"),
                      F.max(F.when(F.col("fits"), _turn(F.col("mix_block"), F.col("whole")))).alias("last")), "plan")
    copies = F.col("whole") + F.when(_turn(block, F.col("whole")) <= F.col("last"), 1).otherwise(0)
    epoch = F.explode(F.filter(F.sequence(F.lit(0), F.col("whole")), lambda e: e < copies))
    within = F.pmod(F.xxhash64("doc_id", "mix_epoch"), F.lit(1 << 20)) / (1 << 20)
    place = (F.col("mix_epoch") + (_turn(block, F.col("mix_epoch")) + within) / BLOCKS) / F.col("reads")
    rows = docs.select("doc_id", "source", F.struct("*").alias("mix_row"))  # keeps other columns out of the way
    return (rows.join(plan, rows["source"].eqNullSafe(plan["mix_source"]))
            .select("mix_row", "doc_id", "reads", epoch.alias("mix_epoch"))
            .select("mix_row.*", "mix_epoch", F.least(place, F.lit(1.0)).alias("mix_order")))
