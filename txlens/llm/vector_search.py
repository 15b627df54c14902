"""Exact top-k search by inner product with MaxScore, over blocks of queries and shards of vectors.

Every dimension is a query term.  In a shard, a term's bound is the most it
can add to a score, counted from the least it adds to any vector.  Terms
are sorted by bound.  Those whose bounds cannot lift a vector over the k-th
best score so far are non-essential: their postings are not traversed, but
probed for vectors that are still competitive.  Each shard returns its best
k per query, and the shards' lists are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txlens.session import shuffle_partitions

#: Vectors whose scores are taken at a time inside a shard; the bar rises after each piece.
PIECE = 2048


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and components of a table (id, vector), sorted by id."""
    ids = table.column("id").to_numpy()
    flat = table.column("vector").combine_chunks()
    flat = flat.flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    return ids[order], flat.reshape(len(ids), -1)[order].astype(np.float64) if len(ids) else np.zeros((0, 0))


def max_score(
    query: np.ndarray, query_id: int, ids: np.ndarray, vectors: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The k best (scores, ids) for one query in one shard, ties to the smaller id; ``ids`` ascend.

    ``bounds`` are the smallest and largest component of the shard in every
    dimension.  Components are whole numbers, so sums in double precision are exact
    while scores stay below 2 ** 53.
    """
    low, high = bounds
    least = np.minimum(query * low, query * high)
    bound = np.maximum(query * low, query * high) - least
    order = np.argsort(-bound, kind="stable")
    # reach[i]: the most that the terms order[i:] can add to a score, their least parts included.
    reach = np.append(np.cumsum((bound + least)[order][::-1])[::-1], 0.0)
    # rest[i]: the most that a vector with the least possible in order[:i] can score.
    rest = float(least.sum()) + np.append(np.cumsum(bound[order][::-1])[::-1], 0.0)
    best_scores, best_ids = np.zeros(0), np.zeros(0, dtype=np.int64)
    for start in range(0, len(ids), PIECE):
        piece, piece_ids = vectors[start : start + PIECE], ids[start : start + PIECE]
        # A later vector whose score equals the bar has a larger id and loses.
        bar = best_scores[-1] if len(best_scores) == k else -np.inf
        essential = min(int(np.searchsorted(-rest, -bar, side="left")), len(order))
        if essential == 0:
            break
        scores = piece[:, order[:essential]] @ query[order[:essential]]
        alive = np.flatnonzero(scores + reach[essential] > bar)
        scores = scores[alive]
        for i in range(essential, len(order)):
            scores = scores + piece[alive, order[i]] * query[order[i]]
            keep = scores + reach[i + 1] > bar
            alive, scores = alive[keep], scores[keep]
        others = piece_ids[alive] != query_id
        scores = np.concatenate([best_scores, scores[others]])
        found = np.concatenate([best_ids, piece_ids[alive[others]]])
        top = np.lexsort((found, -scores))[:k]
        best_scores, best_ids = scores[top], found[top]
    return best_scores, best_ids


def top_k_inner_product(
    queries: DataFrame, vectors: DataFrame, k: int = 5, block_queries: int = 32_768, shard_vectors: int = 65_536
) -> DataFrame:
    """For every query its ``k`` best vectors: (query_id, rank, vec_id, score), all of them if fewer.

    Both tables hold ``id`` (long, unique) and ``vector`` (array of whole
    numbers, none missing); vectors of different lengths never match.  A
    query never finds its own id.  Queries come in blocks and vectors in
    shards, and every block meets every shard in one task of bounded size.
    An empty table gives no rows.
    """
    n_queries, n_vectors = queries.count(), vectors.count()
    blocks = max(1, -(-n_queries // block_queries))
    tasks = shuffle_partitions(queries.sparkSession)
    shards = max(1, -(-n_vectors // shard_vectors), -(-tasks // blocks))
    dims = F.size("vector").alias("dims")

    def part(n: int) -> F.Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.select("id", "vector", dims, part(blocks).alias("block")).withColumn("shard", every(shards))
    right = vectors.select("id", "vector", dims, part(shards).alias("shard")).withColumn("block", every(blocks))

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        query_ids, wanted = _matrix(asked)
        ids, found = _matrix(stored)
        columns: list[list[np.ndarray]] = [[], [], []]
        if not len(ids):
            query_ids, wanted = query_ids[:0], wanted[:0]
        else:
            bounds = found.min(axis=0), found.max(axis=0)
        for query_id, query in zip(query_ids, wanted, strict=True):
            scores, best = max_score(query, query_id, ids, found, bounds, k)
            for column, values in zip(columns, (np.full(len(best), query_id), best, scores.astype(np.int64)), strict=True):
                column.append(values)
        joined = [np.concatenate(c) if c else np.zeros(0, dtype=np.int64) for c in columns]
        return pa.table({"query_id": joined[0], "vec_id": joined[1], "score": joined[2]})

    found = (
        left.groupBy("block", "shard", "dims")
        .cogroup(right.groupBy("block", "shard", "dims"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_number_vectors(table: DataFrame, key: str, vector: str, scale: int = 256) -> DataFrame:
    """(id, vector) with every component turned into floor(scale * x).

    Rows whose vector is null, empty or holds a null, NaN or infinite
    component are left out.
    """
    x = F.col(vector)
    broken = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long"))
    return table.filter(x.isNotNull() & (F.size(x) > 0) & ~broken).select(F.col(key).alias("id"), whole.alias("vector"))
