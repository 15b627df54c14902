"""Centroid clustering by Lloyd's rounds, with vectors and centroids cut by dimension.

Vectors are stored in chunks, and every chunk in blocks of a few dimensions.
A task that holds a block needs only the same slice of the centroids: it
computes what its dimensions add to each squared distance.  Adding these
parts over the blocks of a chunk gives exact distances, and the nearest
centroid.  Each block then adds up its own dimensions by cluster and
replaces its slice of the centroids.  Work is on whole numbers, so results
do not depend on how rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.llm.scratch import Scratch

#: Distances of one chunk to all centroids take about so many numbers.
_CHUNK_CELLS = 1 << 17


def _cut(vectors: DataFrame, n_clusters: int, dims: int, width: int) -> DataFrame:
    """(chunk, block, cells): the chunks' ids, as block -1, and their numbers by block of dimensions."""
    size = max(1, _CHUNK_CELLS // n_clusters)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), size):
                part = batch.slice(row, size)
                ids = part["id"].to_numpy(zero_copy_only=False).astype("<i8")
                cells = part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(part), dims).astype("<i8")
                blocks = [cells[:, a : a + width] for a in range(0, dims, width)]
                # Ids are unique, so the first one names the chunk, also when a lost task is repeated.
                columns = [
                    pa.array(np.full(len(blocks) + 1, ids[0])),
                    pa.array(range(-1, len(blocks)), pa.int32()),
                    pa.array([ids.tobytes(), *[_packed(b) for b in blocks]], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["chunk", "block", "cells"])

    return vectors.mapInArrow(cut, "chunk long, block int, cells binary")


def _packed(cells: np.ndarray) -> bytes:
    """The numbers by row, each in four bytes if all fit, after a byte that tells the width."""
    small = not cells.size or (cells.min() >= -(1 << 31) and cells.max() < 1 << 31)
    return (b"4" if small else b"8") + cells.astype("<i4" if small else "<i8").tobytes()


def _unpacked(cells: pa.Scalar, width: int) -> np.ndarray:
    data = cells.as_buffer()
    kind = "<i4" if data[:1].to_pybytes() == b"4" else "<i8"
    return np.frombuffer(data[1:], kind).reshape(-1, width).astype(np.int64)


def _nearest(chunks: DataFrame, centroids: np.ndarray, width: int) -> DataFrame:
    """(chunk, clusters, distances) of every chunk, from the partial distances of its blocks."""
    k, dims = centroids.shape

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for block, cells in zip(batch["block"].to_pylist(), batch["cells"], strict=True):
                part = centroids[:, block * width : (block + 1) * width]
                x = _unpacked(cells, part.shape[1])
                parts.append(np.stack([((x - c) ** 2).sum(axis=1) for c in part], axis=1).astype("<i8").tobytes())
            yield pa.RecordBatch.from_arrays([batch["chunk"], pa.array(parts, pa.binary())], names=["chunk", "parts"])

    def add(key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for parts in batch["parts"]:
                total = total + np.frombuffer(parts.as_buffer(), "<i8")
        distances = total.reshape(-1, k)
        # argmin takes the first of equal distances, the smaller number.
        cluster = distances.argmin(axis=1)
        distance = distances[np.arange(len(distances)), cluster]
        yield pa.RecordBatch.from_pydict(
            {"chunk": [key[0].as_py()], "clusters": [cluster.astype("<i4").tobytes()], "distances": [distance.astype("<i8").tobytes()]}
        )

    measured = chunks.filter("block >= 0").mapInArrow(measure, "chunk long, parts binary")
    return measured.groupBy("chunk").applyInArrow(add, "chunk long, clusters binary, distances binary")


def _moved(chunks: DataFrame, centroids: np.ndarray, width: int) -> np.ndarray:
    """Centroids after one round: floor of each cluster's mean; empty clusters keep theirs."""
    k, dims = centroids.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells, clusters in zip(batch["block"].to_pylist(), batch["cells"], batch["clusters"], strict=True):
                x = _unpacked(cells, min(width, dims - block * width))
                cluster = np.frombuffer(clusters.as_buffer(), "<i4")
                # The last column counts the members.
                own = sums.setdefault(block, np.zeros((k, x.shape[1] + 1), dtype=np.int64))
                np.add.at(own, cluster, np.column_stack([x, np.ones(len(x), dtype=np.int64)]))
        columns = {"block": pa.array(sums, pa.int32()), "sums": pa.array([s.tobytes() for s in sums.values()], pa.binary())}
        yield pa.RecordBatch.from_pydict(columns)

    def update(key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = key[0].as_py()
        own = centroids[:, block * width : (block + 1) * width]
        sums = sum(np.frombuffer(s.as_buffer(), np.int64) for batch in batches for s in batch["sums"]).reshape(k, -1)
        members = sums[:, -1:]
        own = np.where(members > 0, sums[:, :-1] // np.maximum(members, 1), own)
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "part": [own.astype("<i8").tobytes()]})

    nearest = _nearest(chunks, centroids, width).select("chunk", "clusters")
    sums = chunks.filter("block >= 0").join(nearest, "chunk").select("block", "cells", "clusters").mapInArrow(total, "block int, sums binary")
    parts = sums.groupBy("block").applyInArrow(update, "block int, part binary").collect()
    return np.concatenate([np.frombuffer(r["part"], "<i8").reshape(k, -1) for r in sorted(parts)], axis=1)


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray, rounds: int = 10, width: int = 16) -> tuple[DataFrame, np.ndarray]:
    """Clusters after some rounds, as (id, cluster, distance), and the final centroids.

    ``vectors`` has ``id`` (long, unique, never null) and ``vector``, whole
    numbers as many as a row of ``centroids``, none missing.  Every round
    assigns each vector to the nearest centroid by squared Euclidean
    distance, to the smaller number on ties, and replaces each centroid that
    has vectors by the floor of their mean.  Then vectors are assigned once
    more.  ``width`` dimensions form a block.  Results are exact while
    squared distances and sums stay below 2 ** 63.  Without vectors the
    table is empty and the centroids stay as they are.
    """
    centroids = np.asarray(centroids, dtype=np.int64)
    schema = "id long, cluster int, distance long"
    if not centroids.size:
        return vectors.sparkSession.createDataFrame([], schema), centroids
    scratch = Scratch(vectors.sparkSession)
    chunks = scratch.store(_cut(vectors.select("id", "vector"), *centroids.shape, width))
    if chunks.isEmpty():
        return vectors.sparkSession.createDataFrame([], schema), centroids
    for _ in range(rounds):
        centroids = _moved(chunks, centroids, width)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, clusters, distances in zip(batch["cells"], batch["clusters"], batch["distances"], strict=True):
                columns = [(ids, "<i8"), (clusters, "<i4"), (distances, "<i8")]
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(c.as_buffer(), kind)) for c, kind in columns], names=["id", "cluster", "distance"])

    found = chunks.filter("block = -1").join(_nearest(chunks, centroids, width), "chunk")
    return scratch.store(found.select("cells", "clusters", "distances").mapInArrow(rows, schema)), centroids


def first_by_digest(vectors: DataFrame, n: int, salt: str) -> np.ndarray:
    """The ``n`` vectors whose ids have the smallest SHA-256 digest after a salt: a start that any run finds again."""
    order = F.sha2(F.concat(F.lit(salt), F.col("id").cast("string")), 256)
    rows = vectors.select(order.alias("digest"), "vector").orderBy("digest").limit(n).collect()
    return np.array([r["vector"] for r in rows], dtype=np.int64)
