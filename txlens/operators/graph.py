"""Connected components with DataFrame joins: shared-device rings and transfer networks.

Components are found with the alternating large-star / small-star edge
rewriting of Kiveris et al. ("Connected Components in MapReduce and
Beyond", SoCC 2014).  Every round is two aggregations and two joins over
the edge list; rounds are logarithmic in the graph size, and each round's
edges are checkpointed so lineage stays short.  At the end every node
points straight at the smallest node of its component.

Rings of accounts sharing a device are found on the bipartite
account-device graph, so a device used by many accounts adds one edge per
account, never one per pair of accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.session import checkpoint_dir


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node among u and its neighbours."""
    nbr = _undirected(edges)
    smallest = nbr.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (
        nbr.filter(F.col("v") > F.col("u"))
        .join(smallest, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    nbr = _undirected(edges)
    lower = nbr.filter(F.col("v") < F.col("u"))
    smallest = lower.groupBy("u").agg(F.min("v").alias("m"))
    moved = lower.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = smallest.select("u", F.col("m").alias("v"))
    return moved.unionByName(own).filter(F.col("u") != F.col("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has at most one parent and no parent has a parent."""
    parents = edges.select(F.col("v").alias("n"))
    children = edges.select(F.col("u").alias("n"))
    nested = parents.join(children, "n", "left_semi").limit(1).count() > 0
    if nested:
        return False
    multi = edges.groupBy("u").agg(F.count(F.lit(1)).alias("k")).filter(F.col("k") > 1).limit(1).count() > 0
    return not multi


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 200) -> DataFrame:
    """(node, component) for every node on an edge; ``component`` is the smallest node of its component.

    Nodes must be of one orderable type.  Edges with a null end are
    ignored; self loops add nothing.
    """
    checkpoint_dir(edges.sparkSession)
    current = (
        edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
        .filter(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
        .checkpoint(eager=True)
    )
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError("connected components did not converge")
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    leaves = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return leaves.unionByName(roots).distinct()


def shared_device_account_groups(bronze: DataFrame) -> DataFrame:
    """Accounts linked, directly or through others, by using the same device.

    One row per account in a group of two or more accounts: ``group_id`` is
    the group's smallest account_id, ``group_size`` its accounts and
    ``devices`` the distinct devices its accounts used.
    """
    # Account and device nodes share one string space; the prefixes keep
    # them apart and make every account sort before every device.
    uses = bronze.filter(F.col("account_id").isNotNull() & F.col("device_id").isNotNull()).select(
        F.concat(F.lit("A"), "account_id").alias("src"), F.concat(F.lit("D"), "device_id").alias("dst")
    ).distinct()
    comps = connected_components(uses)
    typed = comps.select(
        F.substring("node", 1, 1).alias("kind"),
        F.expr("substring(node, 2)").alias("id"),
        F.expr("substring(component, 2)").alias("group_id"),
    )
    sizes = typed.groupBy("group_id").agg(
        F.count_if(F.col("kind") == "A").alias("group_size"),
        F.count_if(F.col("kind") == "D").alias("devices"),
    )
    accounts = typed.filter(F.col("kind") == "A").select(F.col("id").alias("account_id"), "group_id")
    return (
        accounts.join(sizes, "group_id")
        .filter(F.col("group_size") >= 2)
        .select("account_id", "group_id", F.col("group_size").cast("long"), F.col("devices").cast("long"))
    )


def transfer_network_components(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Every ledger account and transfer endpoint with its component of transfers in either direction.

    ``component_id`` is the smallest id of the component and
    ``component_size`` its number of nodes; an account without transfers is
    a component of one.
    """
    nodes = (
        accounts.select(F.col("account_id").alias("node"))
        .unionByName(transfers.select(F.col("from_account_id").alias("node")))
        .unionByName(transfers.select(F.col("to_account_id").alias("node")))
        .filter(F.col("node").isNotNull())
        .distinct()
    )
    comps = connected_components(transfers, "from_account_id", "to_account_id")
    labelled = nodes.join(comps, "node", "left").select(
        F.col("node").alias("account_id"), F.coalesce("component", "node").alias("component_id")
    )
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select(
        "account_id", "component_id", F.col("component_size").cast("long")
    )
