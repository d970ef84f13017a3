"""Near-duplicate embeddings by cosine, compared tile by tile in PCA order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components, reach
from salesmart.llm.storage import stored

TILE = "label int, width int, tile long, low double, high double, ids binary, copies binary, vectors binary"
_STEP = 0.01  # width of a slab along the first axis


def principal_axes(vectors: DataFrame, sample: int = 5_000) -> dict[int, np.ndarray]:
    """For each vector length, axes in falling order of how much the unit vectors vary along
    them, from ``sample`` vectors. They decide how early pairs are ruled out, never which."""
    rows = vectors.select("embedding").orderBy(F.xxhash64("embedding")).limit(sample).toArrow()["embedding"].to_pylist()
    axes = {}
    for width in {len(r) for r in rows}:
        x = np.array([r for r in rows if len(r) == width], np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        axes[width] = np.linalg.eigh(x.T @ x)[1][:, ::-1].copy()
    return axes


def links_between(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` (unit vectors in PCA order) reach the cosine ``threshold``.

    The leading dimensions are summed first. What the others can still add is at most the
    product of the norms of the two rests; pairs that cannot get there are given up, and once
    few are left only those are worked out."""
    width, done = a.shape[1], min(8, a.shape[1])
    cosine = a[:, :done] @ b[:, :done].T
    while done < width:
        rest = np.sqrt((a[:, done:] ** 2).sum(1))[:, None] * np.sqrt((b[:, done:] ** 2).sum(1))
        open_pairs = cosine + rest >= threshold - 1e-9
        if open_pairs.mean() < 0.02:
            i, j = np.nonzero(open_pairs)
            found = np.zeros(cosine.shape, bool)
            found[i, j] = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
            return found
        to = min(2 * done, width)
        cosine += a[:, done:to] @ b[:, done:to].T
        done = to
    return cosine >= threshold


def similar_vectors(vectors: DataFrame, threshold: float, tile_rows: int = 1024) -> DataFrame:
    """Link all pairs of ``vectors(vec_id, embedding, label)`` with one label whose cosine
    is at least ``threshold``.

    Returns ``vec_id, n_links, component_id``: how many others are linked directly, and the
    smallest vec_id reachable, itself included. Equal vectors are compared once, whatever
    their number. The others are cut into tiles along their first axis; two tiles are compared
    only if that axis lets them hold a link, and a task sees two tiles at a time.

    Vectors that are null, zero or hold null or non-finite numbers, and those without label or
    id, link with nothing; nor do vectors of different lengths. A repeated row is a vector of
    its own. Other columns are ignored."""
    rows = vectors.select("vec_id", "embedding", F.col("label").cast("int").alias("label"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    good = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
    classes = stored(good.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vectors")
    axes = principal_axes(classes)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for v in batch["embedding"].to_pylist():
                x = np.array(v, np.float64)
                x /= np.abs(x).max()
                x /= np.linalg.norm(x)
                out.append(x @ axes[len(v)] if len(v) in axes else x)
            yield pa.RecordBatch.from_arrays(
                [batch["label"], batch["first_id"], batch["copies"], pa.array([len(x) for x in out], pa.int32()),
                 pa.array([x[0] for x in out], pa.float64()), pa.array([x.tobytes() for x in out], pa.binary())],
                ["label", "first_id", "copies", "width", "lead", "vector"])

    turned = stored(classes.mapInArrow(turn, "label int, first_id long, copies long, width int, lead double, vector binary")
                    .withColumn("slab", F.floor(F.col("lead") / _STEP)), "turned")
    # Neighbouring slabs fill a tile; a slab with more rows than a tile is dealt out over several.
    slabs = turned.groupBy("label", "width", "slab").agg(F.count("*").alias("rows"))
    along = Window.partitionBy("label", "width").orderBy("slab")
    slabs = slabs.withColumn("at", F.floor((F.sum("rows").over(along) - F.col("rows")) / tile_rows)) \
        .withColumn("spread", F.ceil(F.col("rows") / tile_rows))
    tile = F.col("at") + F.pmod(F.xxhash64("first_id"), F.col("spread"))

    def gather(key: tuple, table: pa.Table) -> pa.Table:
        lead = table["lead"].to_numpy()
        return pa.table([[key[0].as_py()], [key[1].as_py()], [key[2].as_py()], [lead.min()], [lead.max()],
                         [table["first_id"].to_numpy().tobytes()], [table["copies"].to_numpy().tobytes()],
                         [b"".join(table["vector"].to_pylist())]],
                        schema=pa.schema([("label", pa.int32()), ("width", pa.int32()), ("tile", pa.int64()), ("low", pa.float64()),
                                          ("high", pa.float64()), ("ids", pa.binary()), ("copies", pa.binary()), ("vectors", pa.binary())]))

    tiles = stored(turned.join(slabs, ["label", "width", "slab"]).withColumn("tile", tile)
                   .groupBy("label", "width", "tile").applyInArrow(gather, TILE), "tiles")
    # Unit vectors with that cosine are at most this far apart, on each axis too.
    apart = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + 1e-9
    place = ["label", "width", "tile", "low", "high"]
    pairs = tiles.select(place).alias("a").join(tiles.select(place).alias("b"), ["label", "width"]) \
        .where(f"a.tile <= b.tile and a.low <= b.high + {apart} and b.low <= a.high + {apart}") \
        .select("label", "width", F.col("a.tile").alias("tile"), F.col("b.tile").alias("other"))
    other = tiles.select("label", "width", F.col("tile").alias("other"), *(F.col(c).alias(f"{c}_b") for c in ("ids", "copies", "vectors")))
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = pairs.repartition(parts, "label", "tile", "other").join(tiles.drop("low", "high"), ["label", "width", "tile"]).join(other, ["label", "width", "other"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (b.slice(i, 1).to_pylist()[0] for b in batches for i in range(b.num_rows)):
            (ids_a, copies_a, a), (ids_b, copies_b, b) = (
                (np.frombuffer(row[f"ids{s}"], np.int64), np.frombuffer(row[f"copies{s}"], np.int64),
                 np.frombuffer(row[f"vectors{s}"]).reshape(-1, row["width"])) for s in ("", "_b"))
            found = links_between(a, b, threshold)
            same = row["tile"] == row["other"]
            if same:
                np.fill_diagonal(found, False)
            root_a, root_b = reach(found, ids_a, ids_b)
            sides = [(ids_a, found @ copies_b, root_a)] + ([] if same else [(ids_b, copies_a @ found, root_b)])
            for own, links, root in sides:
                use = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(own[use]), pa.array(links[use]), pa.array(root[use])], ["id", "links", "root"])

    found = stored(both.mapInArrow(compare, "id long, links long, root long"), "vector-links")
    component = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    answers = classes.join(links, F.col("first_id") == F.col("id"), "left").drop("id") \
        .join(component, F.col("first_id") == F.col("id"), "left") \
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "first_id").alias("component_id"))
    linked = good.join(answers, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))) \
        .select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone)
