"""Balanced shards from a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of cells.  Every shard owns several points on
it, its virtual nodes, and a key belongs to the first point clockwise from
its cell.  No shard may hold more than its capacity: rows that overflow a
full shard continue clockwise to the next shard with room.  Capacities add
up to the number of rows, so row counts differ by at most one, and only
overflowing rows leave the shard that the ring names.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RING_CELLS = 1 << 14


def clockwise_shards(n_shards: int, virtual_nodes: int) -> list[list[int]]:
    """For every cell of the ring, all shards in the order in which its keys try them."""
    points = []
    for shard in range(n_shards):
        for node in range(virtual_nodes):
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            points.append((int.from_bytes(digest, "big") % RING_CELLS, digest, shard))
    points.sort()
    # Walk anticlockwise: the point met last is the nearest one clockwise.
    order = list(dict.fromkeys(shard for _, _, shard in points))
    preferences: list[list[int]] = [[]] * RING_CELLS
    last = len(points) - 1
    for cell in range(RING_CELLS - 1, -1, -1):
        while last >= 0 and points[last][0] >= cell:
            nearest = points[last][2]
            order = [nearest] + [s for s in order if s != nearest]
            last -= 1
        preferences[cell] = order
    return preferences


def place_cells(rows_per_cell: dict[int, int], n_shards: int, virtual_nodes: int) -> list[tuple[int, int, int, int, int]]:
    """Cut each cell's rows into runs (cell, shard, first row, end row, slot of the first row).

    All cells first fill the shards that own them, in ring order; what does
    not fit then continues clockwise.
    """
    total = sum(rows_per_cell.values())
    capacity = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    used = [0] * n_shards
    preferences = clockwise_shards(n_shards, virtual_nodes)
    placed = dict.fromkeys(rows_per_cell, 0)
    runs = []

    def put(cell: int, shard: int) -> None:
        take = min(rows_per_cell[cell] - placed[cell], capacity[shard] - used[shard])
        if take > 0:
            runs.append((cell, shard, placed[cell], placed[cell] + take, used[shard]))
            placed[cell] += take
            used[shard] += take

    for cell in sorted(rows_per_cell):
        put(cell, preferences[cell][0])
    for cell in sorted(rows_per_cell):
        for shard in preferences[cell][1:]:
            put(cell, shard)
    return runs


def assign_shards(items: DataFrame, key: str, n_shards: int = 8, virtual_nodes: int = 128) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 in each shard) and ``home_shard`` (the ring's choice) to every row.

    Rows with a null key share one place on the ring and overflow like any
    other.  Equal rows are interchangeable.  An empty table stays empty.
    Columns named ``shard``, ``slot`` or ``home_shard`` are replaced.  Pass
    only the columns that the assignment has to carry: every row is
    shuffled once.
    """
    spark = items.sparkSession
    carried = [c for c in items.columns if c.lower() not in ("shard", "slot", "home_shard")]
    values = [F.col(f"`{c}`") for c in carried]
    ring = items.select(
        F.struct(*values).alias("row"),
        F.xxhash64(F.col(f"`{key}`")).alias("hash"),
    ).withColumn("cell", F.pmod("hash", F.lit(RING_CELLS)).cast("int"))
    # At most RING_CELLS rows, whatever the input's size.
    counts = {r["cell"]: r["count"] for r in ring.groupBy("cell").count().collect()}
    runs = place_cells(counts, n_shards, virtual_nodes)
    home = clockwise_shards(n_shards, virtual_nodes)
    columns = list(zip(*((*run, home[run[0]][0]) for run in runs), strict=True)) or [[]] * 6
    names = ("cell", "shard", "first_row", "end_row", "first_slot", "home_shard")
    types = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32())
    table = pa.table({n: pa.array(c, t) for n, c, t in zip(names, columns, types, strict=True)})
    # At most RING_CELLS + n_shards ** 2 runs: each full shard cuts few cells.
    plan = F.broadcast(spark.createDataFrame(table))

    in_cell = Window.partitionBy("cell").orderBy("hash", F.to_json("row"))
    numbered = ring.withColumn("n", F.row_number().over(in_cell).cast("long") - 1)
    placed = numbered.join(plan, "cell").filter((F.col("n") >= F.col("first_row")) & (F.col("n") < F.col("end_row")))
    return placed.select(
        *[F.col("row").getField(c).alias(c) for c in carried],
        "shard",
        (F.col("first_slot") + F.col("n") - F.col("first_row")).alias("slot"),
        "home_shard",
    )
