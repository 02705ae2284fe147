"""Bayesian Personalized Ranking (Rendle et al., 2009) trained with DataFrames.

A pair (u, i, j) says user u preferred item i to item j.  The model scores
``x_uij = <w_u, h_i - h_j>`` and maximises ``sum log sigmoid(x_uij)`` minus an
L2 penalty.  Training is full-batch gradient ascent on the mean gradient of
each user and item.

Pairs are dealt once to blocks of neighbouring users, by range, so those of a
very active user fill several blocks.  Users and items are dealt to parts.  In
an epoch each part sends a block the vectors that its pairs mention, and the
block returns one share of each vector's next value, however many of its pairs
use it.  So vectors travel once per block instead of once per pair.  What a part
and a block exchange is one row of packed numbers: components travel as 40-bit
fractions of a power of two above the vector's largest one, which rounds them by
less than 10^-11 of it.  Every few epochs the vectors are written to the shared folder, which
cuts the plan; between two writes the pairs are shuffled once.

Recommendations score every item for every user, but in blocks: each (user
chunk, item block) group is scored with matrix products in a Pandas UDF, and
only each user's best unseen items per block leave the task.  The result is
exact and never materialises all user-item pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefpairs.operators.topk import top_k_per_group
from prefpairs.tables import Workspace, discard, materialize

#: Pairs of a block.  A task holds them and the vectors of their users and items.
BLOCK_PAIRS = 1_000_000
LEAST_BLOCKS = 8

#: Pairs whose gradients a task holds at a time.
STEP_PAIRS = 50_000

#: Epochs between two writes of the vectors.
EPOCHS_PER_WRITE = 5

#: Scores that a task holds at a time.
STEP_SCORES = 4_000_000


def _init_vectors(ids: DataFrame, id_col: str, dim: int, seed: int, scale: float, name: str) -> DataFrame:
    """Deterministic small random vectors from a hash of (id, position, seed)."""
    positions = F.sequence(F.lit(0), F.lit(dim - 1))
    vec = F.transform(positions, lambda k: (F.pmod(F.xxhash64(F.col(id_col), k, F.lit(seed)), F.lit(20001))
                                            .cast("double") / 10000.0 - 1.0) * scale)
    return ids.select(name, vec.alias("vec"))


def _dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def _minus(a, b):
    return F.zip_with(a, b, lambda x, y: x - y)


def _numbered_pairs(pairs: DataFrame, ids: DataFrame) -> DataFrame:
    """``(u, i, j, weight)``: distinct pairs by the numbers of their ids, and how often each occurs.

    A pair without a user or an item weighs nothing.
    """
    def numbers(kind: str, id_col: str, number: str) -> DataFrame:
        return ids.where(F.col("kind") == kind).select(F.col("id").alias(f"_{id_col}"), F.col("number").alias(number))

    complete = F.col("uid").isNotNull() & F.col("pos_item").isNotNull() & F.col("neg_item").isNotNull()
    pairs = pairs.groupBy("uid", "pos_item", "neg_item").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "weight", F.when(complete, F.col("n")).otherwise(0).cast("double"))
    for kind, id_col, number in (("user", "uid", "u"), ("item", "pos_item", "i"), ("item", "neg_item", "j")):
        pairs = pairs.join(numbers(kind, id_col, number), F.col(id_col).eqNullSafe(F.col(f"_{id_col}"))).drop(id_col, f"_{id_col}")
    return pairs.select("u", "i", "j", "weight")


#: Vectors of one part that one block uses; ``copies`` counts the blocks that use each.
PARCEL = "block int, part int, place binary, uses binary, copies binary, exponent binary, vec binary"

#: Numbers of users and items hold their part above this bit, and their place in it below.
PART_BIT = 33


def _parcel_format(dim: int):
    """``(pack, opened)``, which turn vectors into parcels and back."""
    def pack(rows: pd.DataFrame, ends: np.ndarray, place: np.ndarray, uses: np.ndarray, copies: np.ndarray,
             vec: np.ndarray) -> pd.DataFrame:
        """One parcel for each row's ``block`` and ``part``; the vectors of row k end before ``ends[k]``."""
        cuts = [slice(lo, hi) for lo, hi in zip([0, *ends[:-1]], ends, strict=True)]
        exponent = np.frexp(np.abs(vec).max(axis=1))[1].astype(np.int16)
        # The five low bytes of a whole number below 2^39.
        whole = np.rint(np.ldexp(vec, 39 - exponent[:, None])).clip(1 - 2**39, 2**39 - 1).astype("<i8", order="C")
        packed = whole.view(np.uint8).reshape(len(vec), dim, 8)[:, :, :5]
        return pd.DataFrame({
            "block": rows["block"].to_numpy(), "part": rows["part"].to_numpy(),
            "place": [np.diff(place[cut], prepend=0).astype(np.int32).tobytes() for cut in cuts],
            "uses": [uses[cut].astype(np.int64).tobytes() for cut in cuts],
            "copies": [copies[cut].astype(np.int32).tobytes() for cut in cuts],
            "exponent": [exponent[cut].tobytes() for cut in cuts], "vec": [packed[cut].tobytes() for cut in cuts]})

    def opened(parcels: pd.DataFrame) -> tuple[np.ndarray, ...]:
        """``(ends, place, uses, copies, vec)`` of all parcels in order."""
        place = [np.cumsum(np.frombuffer(data, np.int32)) for data in parcels["place"]]
        uses, copies, exponent, packed = (np.frombuffer(b"".join(parcels[name]), kind) for name, kind in (
            ("uses", np.int64), ("copies", np.int32), ("exponent", np.int16), ("vec", np.uint8)))
        whole = np.zeros((len(uses), dim, 8), np.uint8)
        whole[:, :, 3:] = packed.reshape(len(uses), dim, 5)
        vec = np.ldexp((whole.view("<i8")[:, :, 0] >> 24).astype(float), exponent[:, None] - 39)
        return np.cumsum([len(p) for p in place]), np.concatenate(place), uses, copies, vec
    return pack, opened


def _first_parcels(dim: int):
    """Packs the starting vectors of a part for the blocks that use them."""
    pack, _ = _parcel_format(dim)

    def step(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "place"], ignore_index=True)
        last = ~rows["block"].duplicated(keep="last")
        return pack(rows[last], np.flatnonzero(last) + 1, *(rows[c].to_numpy() for c in ("place", "uses", "copies")),
                    rows[[f"v{k}" for k in range(dim)]].to_numpy())
    return step


def _block_step(dim: int, lr: float, reg: float):
    """Adds up a block's gradients; the shares of all blocks sum to the next value of each vector."""
    pack, opened = _parcel_format(dim)

    def step(pairs: pd.DataFrame, parcels: pd.DataFrame) -> pd.DataFrame:
        parcels = parcels.sort_values("part", ignore_index=True)
        ends, place, uses, copies, vec = opened(parcels)
        numbers = (np.repeat(parcels["part"].to_numpy(np.int64), np.diff(ends, prepend=0)) << PART_BIT) + place
        grad = np.zeros((dim, len(numbers)))
        places = [np.searchsorted(numbers, pairs[c].to_numpy()) for c in ("u", "i", "j")]
        for start in range(0, len(pairs), STEP_PAIRS):
            u, i, j = (at[start: start + STEP_PAIRS] for at in places)
            wu, d = vec[u], vec[i] - vec[j]
            # d/dx log sigmoid(x) = sigmoid(-x)
            c = pairs["weight"].to_numpy()[start: start + STEP_PAIRS] * np.exp(-np.logaddexp(0, (wu * d).sum(axis=1)))
            for k in range(dim):
                to_item = c * wu[:, k]
                grad[k] += (np.bincount(u, c * d[:, k], len(numbers)) + np.bincount(i, to_item, len(numbers))
                            - np.bincount(j, to_item, len(numbers)))
        share = lr * grad.T / np.maximum(uses, 1)[:, None] + (1 - lr * reg) * vec / copies[:, None]
        return pack(parcels, ends, place, uses, copies, share)
    return step


def _part_step(dim: int):
    """Sums the shares of a part's vectors and packs the sums for the same blocks."""
    pack, opened = _parcel_format(dim)

    def step(parcels: pd.DataFrame) -> pd.DataFrame:
        parcels = parcels.sort_values("block", ignore_index=True)
        ends, place, uses, copies, vec = opened(parcels)
        nodes, at = np.unique(place, return_inverse=True)
        total = np.zeros((len(nodes), dim))
        for lo, hi in zip([0, *ends[:-1]], ends, strict=True):
            total[at[lo:hi]] += vec[lo:hi]  # a parcel holds a place once
        return pack(parcels, ends, place, uses, copies, total[at])
    return step


def _last_values(dim: int, summed: bool):
    """One row for each vector of a part, from the blocks' shares or else from whole vectors."""
    _, opened = _parcel_format(dim)

    def step(parcels: pd.DataFrame) -> pd.DataFrame:
        ends, place, _, copies, vec = opened(parcels.sort_values("block"))
        nodes, at = np.unique(place, return_inverse=True)
        total = np.zeros((len(nodes), dim))
        for lo, hi in zip([0, *ends[:-1]], ends, strict=True):
            total[at[lo:hi]] += vec[lo:hi] if summed else vec[lo:hi] / copies[lo:hi, None]
        numbers = (np.int64(parcels["part"].iloc[0]) << PART_BIT) + nodes
        return pd.DataFrame({"number": numbers} | {f"v{k}": total[:, k] for k in range(dim)})
    return step


def train_bpr(pairs: DataFrame, dim: int = 16, epochs: int = 15, lr: float = 0.5, reg: float = 0.01,
              seed: int = 11, block_pairs: int = BLOCK_PAIRS) -> tuple[DataFrame, DataFrame]:
    """User factors ``(uid, vec)`` and item factors ``(item, vec)`` from ``(uid, pos_item, neg_item)``."""
    spark, values = pairs.sparkSession, [f"v{k}" for k in range(dim)]
    with Workspace(spark, "bpr") as work:
        pairs = work.store(pairs.select("uid", "pos_item", "neg_item"), "pairs")
        blocks = max(LEAST_BLOCKS, math.ceil(pairs.count() / block_pairs))
        users = pairs.select(F.lit("user").alias("kind"), F.col("uid").alias("id"))
        items = pairs.select(F.lit("item").alias("kind"), F.explode(F.array("pos_item", "neg_item")).alias("id"))
        # The number's upper bits are the partition, so each partition is a part.
        ids = work.store(users.distinct().union(items.distinct()).repartition(blocks, "kind", "id").withColumn(
            "number", F.monotonically_increasing_id()), "ids")
        dealt = work.store(_numbered_pairs(pairs, ids).repartitionByRange(blocks, "u", "i", "j").withColumn(
            "block", F.spark_partition_id()), "dealt")
        used = dealt.select("block", "weight", F.explode(F.array("u", "i", "j")).alias("number")).groupBy("number").agg(
            F.sum("weight").alias("uses"), F.collect_set("block").alias("blocks"))
        start = _init_vectors(ids.where("kind = 'user'"), "id", dim, seed, 0.1, "number").union(
            _init_vectors(ids.where("kind = 'item'"), "id", dim, seed + 1, 0.1, "number"))
        first = used.join(start, "number").select(
            F.explode("blocks").alias("block"), F.shiftright("number", PART_BIT).cast("int").alias("part"),
            F.col("number").bitwiseAND((1 << PART_BIT) - 1).alias("place"), "uses", F.size("blocks").alias("copies"),
            *[F.col("vec")[k].alias(v) for k, v in enumerate(values)])
        parcels, path = materialize(first.groupBy("part").applyInPandas(_first_parcels(dim), PARCEL), "bpr", "parcels")
        for epoch in range(1, epochs + 1):
            shares = dealt.groupBy("block").cogroup(parcels.groupBy("block")).applyInPandas(_block_step(dim, lr, reg), PARCEL)
            if epoch == epochs:
                parcels = shares
                break
            parcels = shares.groupBy("part").applyInPandas(_part_step(dim), PARCEL)
            if epoch % EPOCHS_PER_WRITE == 0:
                parcels, moved_path = materialize(parcels, "bpr", "parcels")
                discard(spark, path)
                path = moved_path
        factors, factors_path = materialize(parcels.groupBy("part").applyInPandas(
            _last_values(dim, epochs > 0), "number long, " + ", ".join(f"{v} double" for v in values)), "bpr", "factors")
        discard(spark, path)
        _, named = materialize(factors.join(ids, "number").select("kind", "id", F.array(*values).alias("vec")), "bpr", "named")
        discard(spark, factors_path)
    # Read apart, so that callers can join users with items.
    return (spark.read.parquet(named).where("kind = 'user'").select(F.col("id").alias("uid"), "vec"),
            spark.read.parquet(named).where("kind = 'item'").select(F.col("id").alias("item"), "vec"))


def pair_scores(pairs: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Adds ``x``, the model's preference of ``pos_item`` over ``neg_item`` (0 when unknown)."""
    u = users.select("uid", F.col("vec").alias("wu"))
    i = items.select(F.col("item").alias("pos_item"), F.col("vec").alias("hi"))
    j = items.select(F.col("item").alias("neg_item"), F.col("vec").alias("hj"))
    joined = pairs.join(u, "uid", "left").join(i, "pos_item", "left").join(j, "neg_item", "left")
    x = F.when(F.col("wu").isNull() | F.col("hi").isNull() | F.col("hj").isNull(), F.lit(0.0)).otherwise(
        _dot(F.col("wu"), _minus(F.col("hi"), F.col("hj"))))
    return joined.withColumn("x", x).drop("wu", "hi", "hj")


def pairwise_accuracy(scored: DataFrame, score: str = "x") -> DataFrame:
    """One row: ``n_test`` and ``auc``, the mean of 1 for a positive score, 0.5 for 0, 0 otherwise."""
    credit = F.when(F.col(score) > 0, 1.0).when(F.col(score) == 0, 0.5).otherwise(0.0)
    return scored.agg(F.count(F.lit(1)).alias("n_test"), F.avg(credit).alias("auc"))


def _top_items_udf(k: int, dim: int):
    def score(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if users.empty or items.empty:
            return pd.DataFrame({"uid": pd.Series([], dtype=object), "best": pd.Series([], dtype=object)})
        # In order of item, so that equal scores are cut in that order.
        items = items.sort_values("item", ignore_index=True)
        ids, hi = items["item"].to_numpy(), np.vstack(items["vec"].to_numpy()).reshape(len(items), dim)
        place, best = pd.Index(ids), []
        step = max(1, STEP_SCORES // len(ids))
        for start in range(0, len(users), step):
            part = users.iloc[start: start + step]
            scores = np.vstack(part["vec"].to_numpy()) @ hi.T
            for row, seen in zip(scores, part["seen"]):
                if seen is not None and len(seen):
                    known = place.get_indexer(seen)
                    row[known[known >= 0]] = -np.inf
                least = np.partition(row, len(row) - k)[len(row) - k] if k < len(row) else -np.inf
                top = np.flatnonzero((row >= least) & (row > -np.inf))
                top = top[np.argsort(-row[top], kind="stable")[:k]]
                best.append([{"score": s, "item": i} for s, i in zip(row[top].tolist(), ids[top])])
        return pd.DataFrame({"uid": users["uid"].to_numpy(), "best": best})
    return score


def recommend(users: DataFrame, items: DataFrame, seen: DataFrame, k: int = 10, dim: int = 16,
              block_items: int = 500_000, block_users: int = 100_000) -> DataFrame:
    """Each user's ``k`` best-scoring items that are not in ``seen`` (uid, item).

    Each item block gets the user's seen items of that block and returns the
    user's ``k`` best others, so the best of all blocks are exact.
    """
    n_items, n_users = items.count(), users.count()
    item_blocks = max(1, math.ceil(n_items / block_items))
    user_chunks = max(LEAST_BLOCKS, math.ceil(n_users / block_users))
    block_of_item = F.pmod(F.xxhash64("item"), F.lit(item_blocks)).cast("int")
    known = seen.groupBy("uid", block_of_item.alias("block")).agg(F.collect_set("item").alias("seen"))
    u = (users.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1))))
         .join(known, ["uid", "block"], "left")
         .select(F.pmod(F.xxhash64("uid"), F.lit(user_chunks)).cast("int").alias("chunk"), "block", "uid", "vec", "seen"))
    i = (items.withColumn("block", block_of_item)
         .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(user_chunks - 1))))
         .select("chunk", "block", "item", "vec"))
    candidates = u.groupBy("chunk", "block").cogroup(i.groupBy("chunk", "block")).applyInPandas(
        _top_items_udf(k, dim), schema="uid string, best array<struct<score: double, item: string>>")
    top = top_k_per_group(candidates.select("uid", F.inline("best")), ["uid"], [F.col("score").desc(), F.col("item").asc()], k,
                          spread=["item"], rank_col="rank")
    return top.select("uid", "rank", "item", "score")
