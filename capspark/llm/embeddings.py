"""Near-duplicate vectors by cosine similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capspark.llm.components import connected_components
from capspark.llm.storage import saved


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as int8, with the scale of each and the length of what rounding took from it."""
    scale = np.abs(vectors).max(1) / 127
    small = np.rint(vectors / scale[:, None]).astype(np.int8)
    # The last term covers the rounding of the double-precision steps themselves.
    return small, scale, np.linalg.norm(vectors - small * scale[:, None], axis=1) + 1e-12


def close_pairs(left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of unit vectors with a dot product of ``least`` or more.

    For the int8 versions a', b' of a and b with errors e and f, ``|ab - a'b'| <= e + f + ef``.  Only pairs that can
    reach ``least`` within that bound are computed again in double precision.
    """
    (a, scale_a, lost_a), (b, scale_b, lost_b) = quantised(left), quantised(right)
    # Whole numbers up to 2 ** 24 are exact in single precision, which has fast matrix products.  The scales are applied
    # in single precision too; 1e-5 more than covers that.
    kind = np.float32 if left.shape[1] * 127 ** 2 < 1 << 24 else np.float64
    products = (a.astype(kind) @ b.astype(kind).T) * scale_a.astype(np.float32)[:, None] * scale_b.astype(np.float32)
    most = lost_b.max()
    i, j = np.nonzero(products >= (least - 1e-5 - lost_a - most - lost_a * most).astype(np.float32)[:, None])
    near = np.concatenate([np.zeros(0, bool), *(np.einsum("ij,ij->i", left[i[k:k + 65536]], right[j[k:k + 65536]]) >= least for k in range(0, len(i), 65536))])
    return i[near], j[near]


def _tile_links(least: float):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        _, first, second = (k.as_py() for k in key)
        table = table.combine_chunks()
        ids, tile, copies = (table.column(c).to_numpy() for c in ("vec_id", "tile", "copies"))
        unit = np.vstack(table.column("vector").to_numpy()).astype(np.float64)
        unit /= np.abs(unit).max(1)[:, None]  # else the squares of very small or large numbers are lost
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        x, y = np.flatnonzero(tile == first), np.flatnonzero(tile == second)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if len(x) and len(y):
            i, j = close_pairs(unit[x], unit[y], least)
            i, j = x[i], y[j]
            if first == second:
                i, j = i[i < j], j[i < j]
            links += np.bincount(i, copies[j], len(ids)).astype(np.int64) + np.bincount(j, copies[i], len(ids)).astype(np.int64)
            while True:  # hand the smallest row number on along the links
                low = np.minimum(root[i], root[j])
                before = root.copy()
                np.minimum.at(root, i, low)
                np.minimum.at(root, j, low)
                root = root[root]
                if (root == before).all():
                    break
        told = links > 0
        return pa.table({"vec_id": ids[told], "links": links[told], "root": ids[root[told]]})
    return run


def near_vectors(vectors: DataFrame, least: float = 0.98, tile: int = 1024) -> DataFrame:
    """How many vectors of the same label each vector has at a cosine of ``least`` or more, and its connected group.

    ``vectors`` needs ``vec_id`` (long, unique), ``embedding`` (array of floats) and ``label``; other columns are
    ignored.  Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id reachable, itself included) and
    ``kept`` (it is that smallest id).  Vectors that are null, empty, zero or hold a null or non-finite number, and those
    without a label, link with nothing.  Vectors of different length are not compared.

    Equal vectors are compared once.  The rest of a label is dealt to tiles of about ``tile`` vectors, and each pair of
    tiles is one group of the job, so a large label makes more groups rather than larger ones.  A pair of tiles
    reports counts and one link per vector, never all pairs.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    sound = (F.col("label").isNotNull() & F.expr("size(vector) > 0")
             & F.expr("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))") & F.expr("exists(vector, x -> x <> 0)"))
    rows = saved(rows.withColumn("sound", F.coalesce(sound, F.lit(False))), "vectors")
    same = ["label", "vector"]
    kinds = saved(rows.where("sound").groupBy(*same).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
                  .withColumn("part", F.xxhash64("label", F.size("vector"))), "vectors")
    tiles = kinds.groupBy("part").agg(F.ceil(F.count("*") / tile).alias("tiles"))
    dealt = (kinds.join(tiles, "part").withColumn("tile", F.pmod(F.xxhash64("node"), "tiles"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
             .select("part", F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"),
                     F.col("node").alias("vec_id"), "tile", "copies", "vector"))
    links = saved(dealt.groupBy("part", "first", "second").applyInArrow(_tile_links(least), "vec_id long, links long, root long"), "links")
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy(F.col("vec_id").alias("node")).agg(F.sum("links").alias("links"))
    found = (kinds.join(counts, "node", "left").join(groups, "node", "left")
             .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")))
    linked = rows.where("sound").join(found, same).select("vec_id", "n_links", "component_id")
    return (linked.union(rows.where("not sound").select("vec_id", F.lit(0).cast("long"), "vec_id"))
            .withColumn("kept", F.col("component_id") == F.col("vec_id")))
