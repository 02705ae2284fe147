"""Near duplicates among embeddings, by products of quantised tiles.

Vectors are scaled to length one and rounded to 8-bit integers.  The rounding
error of each vector is known, so the product of two rounded vectors gives
rigorous bounds on their cosine.  Most pairs are decided by the bounds; only
those that may lie on either side of the threshold are computed again in
double precision.

All vectors are compared with all others, tile by tile.  A tile pair reports
link counts and, instead of its links, one least connected vector for each of
its vectors.  So the output of a tile never grows with the size of a cluster.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefpairs.operators.graph import edge_components
from prefpairs.tables import materialize

TILE_ROWS = 8192
_STRIPE_ROWS = 64
#: Covers the rounding of the bounds themselves.
_SLACK = 1e-5


def _quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(integers, scale, error)``: each row of ``unit`` is integers times scale, up to a vector of length error."""
    scale = (np.abs(unit).max(axis=1) / 127).astype(np.float32)
    integers = np.rint(unit / scale[:, None])
    return integers.astype(np.int8), scale, np.linalg.norm(unit - integers * scale[:, None].astype(np.float64), axis=1)


def _links(a: np.ndarray, b: np.ndarray, threshold: float, same: bool) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(x, y, linked)`` for each stripe of rows of ``a``: packed bits that tell which rows ``x`` of ``a`` and ``y`` of ``b`` have the cosine.

    One comparison with the loosest bound leaves out the rows that link with
    nothing, so only what remains is looked at pair by pair.  If ``a`` and ``b``
    are the ``same``, no row links with itself.
    """
    (qa, sa, ea), (qb, sb, eb) = _quantise(a), _quantise(b)
    right = qb.astype(np.float32).T
    loosest = np.float32(threshold - (ea.max() + (1 + ea.max()) * eb.max() + _SLACK))
    blocks = []
    for i in range(0, len(a), _STRIPE_ROWS):
        product = qa[i:i + _STRIPE_ROWS].astype(np.float32) @ right
        product *= sb
        near = product >= (loosest / sa[i:i + _STRIPE_ROWS])[:, None]
        if same:
            near[np.arange(len(near)), np.arange(i, i + len(near))] = False
        x, y = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if not len(x):
            continue
        product = product[np.ix_(x, y)]
        x += i
        cosine = product * sa[x, None]
        # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|, where |y| = 1 and |x'| <= 1 + |x - x'|.
        error = ea[x, None] + (1 + ea[x, None]) * eb[None, y] + _SLACK
        linked = cosine >= threshold + error
        u, v = np.nonzero((cosine >= threshold - error) & ~linked)
        for k in range(0, len(u), 1 << 16):
            part = slice(k, k + (1 << 16))
            linked[u[part], v[part]] = np.einsum("ij,ij->i", a[x[u[part]]], b[y[v[part]]]) >= threshold
        if same:
            linked &= x[:, None] != y
        blocks.append((x, y, np.packbits(linked, axis=1)))
    return blocks


def _compare(left: pd.Series, right: pd.Series, threshold: float) -> pd.DataFrame:
    """Link counts and least connected ids of the vectors of one tile pair."""
    tiles = []
    for row in (left, right):
        vectors = np.frombuffer(row["vectors"], np.float32).reshape(len(row["ids"]), -1).astype(np.float64)
        tiles.append((np.asarray(row["ids"]), np.asarray(row["copies"]),
                      vectors / np.linalg.norm(vectors, axis=1, keepdims=True)))
    (ids_a, copies_a, a), (ids_b, copies_b, b) = tiles
    same = left["tile"] == right["tile"]
    blocks = _links(a, b, threshold, same)
    count_a, count_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    low_a, low_b = ids_a.copy(), ids_b.copy()
    top, first, changed = np.iinfo(np.int64).max, True, True
    while changed:
        changed = False
        for x, y, packed in blocks:
            linked = np.unpackbits(packed, axis=1, count=len(y)).astype(bool)
            if first:
                count_a[x] += linked @ copies_b[y]
                count_b[y] += copies_a[x] @ linked
            new_a = np.minimum(low_a[x], np.where(linked, low_b[y], top).min(axis=1))
            new_b = np.minimum(low_b[y], np.where(linked, new_a[:, None], top).min(axis=0))
            changed |= bool((new_a < low_a[x]).any() or (new_b < low_b[y]).any())
            low_a[x], low_b[y] = new_a, new_b
        if same:
            low_a = low_b = np.minimum(low_a, low_b)
        first = False
    out = pd.DataFrame({"id": ids_a, "n_links": count_a, "low": low_a})
    if not same:
        out = pd.concat([out, pd.DataFrame({"id": ids_b, "n_links": count_b, "low": low_b})])
    return out[out["n_links"] > 0]


def link_vectors(embeddings: DataFrame, threshold: float = 0.9, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links vectors whose cosine is ``threshold`` or more, and groups what is linked.

    ``embeddings`` has ``vec_id`` and ``embedding`` (array of float); other
    columns are ignored.  Returns one row per row of ``embeddings``: ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (least vec_id
    reachable by links) and ``kept`` (whether it is this row's).  Equal vectors
    are compared once and count as often as they occur.  A vector links with
    nothing if it is null, empty or zero or holds a null or non-finite
    component, and vectors of different lengths never link.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    distinct, _ = materialize(
        rows.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("id"),
                                                                     F.count(F.lit(1)).alias("copies")), "vectors", "distinct")
    tiles = distinct.count() // tile_rows + 1

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"tile": group["tile"].iloc[:1], "dim": group["dim"].iloc[:1], "ids": [group["id"].to_numpy()],
                             "copies": [group["copies"].to_numpy()],
                             "vectors": [np.stack(group["embedding"]).astype(np.float32).tobytes()]})

    packed, _ = materialize(
        distinct.withColumns({"tile": F.pmod(F.xxhash64("id"), F.lit(tiles)), "dim": F.size("embedding")})
        .groupBy("tile", "dim").applyInPandas(pack, "tile long, dim int, ids array<long>, copies array<long>, vectors binary"),
        "vectors", "tiles")

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("tile")
        if len(group) == 1 and key[1] != key[2]:  # the other tile has no vector of this length
            return pd.DataFrame({"id": [], "n_links": [], "low": []}, dtype="int64")
        return _compare(group.iloc[0], group.iloc[-1], threshold)

    partner = packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    found, _ = materialize(
        partner.groupBy("dim", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"))
        .applyInPandas(compare, "id long, n_links long, low long"), "vectors", "found")
    links = found.groupBy("id").agg(F.sum("n_links").alias("n"))
    groups = edge_components(found, "id", "low")
    by_vector, _ = materialize(
        distinct.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
            "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id")), "vectors", "by_vector")
    return rows.join(by_vector, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
