"""Work on groups of any size without giving a whole group to one task: leaders, tiles and connected components."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from signalmill.operators.joins import lookup_join
from signalmill.operators.partitioning import shuffle_width
from signalmill.workspace import materialize_compacted

TILE_KEYS = ("group", "low_block", "high_block")


def with_representatives(members: DataFrame) -> DataFrame:
    """Add to rows of ``key`` and ``id`` the key's least id as ``leader``, and whether the key is ``shared`` by several.

    The rows of a key are dealt out by id. Only one summary per share meets the others.
    """
    salt = pmod(xxhash64("id"), lit(shuffle_width(members))).cast("int")
    # With nulls ruled out up front, both readers of the shuffle have the same plan and so share it.
    dealt = members.filter("key IS NOT NULL AND id IS NOT NULL").select(
        "key", "id", salt.alias("salt")
    )
    dealt = dealt.repartition("key", "salt")
    shares = dealt.groupBy("key", "salt").agg(
        F.min("id").alias("least"), F.max("id").alias("greatest")
    )
    whole = Window.partitionBy("key")
    leader = F.min("least").over(whole)
    greatest = F.max("greatest").over(whole)
    shares = shares.select(
        "key", "salt", leader.alias("leader"), (leader < greatest).alias("shared")
    )
    return dealt.join(shares, ["key", "salt"]).drop("salt")


def assign_tiles(members: DataFrame) -> DataFrame:
    """Deal the members of groups into tiles of bounded size, so that any two who need comparing share a tile.

    ``members`` has ``group``, ``id``, ``load`` (the share of a block that the row fills) and ``family``. Members of
    one family need no comparing with each other; null is no family. A group that fits a block is one tile. A
    ``crowded`` one is cut into blocks, and a tile is a block or a pair of blocks. The blocks of the largest family
    are never paired with each other, so a group that is mostly one family costs in proportion to its size.

    Returns a member once per tile, with the columns in ``TILE``, its own ``block`` and ``crowded``.
    """
    families = members.groupBy("group", "family").agg(F.sum("load").alias("load"))
    largest = F.max(when(isnotnull("family"), struct("load", "family")))
    crowds = (
        families.groupBy("group")
        .agg(F.sum("load").alias("total"), largest.alias("core"))
        .filter("total > 1")
    )
    crowds = crowds.selectExpr(
        "`group`",
        "core.family AS core_family",
        "int(ceil(coalesce(core.load, 0))) AS core_blocks",
        "int(ceil(total - coalesce(core.load, 0))) AS other_blocks",
    )
    dealt = lookup_join(
        members, materialize_compacted(crowds), "group", ["id"]
    ).withColumn("crowded", isnotnull("core_blocks"))
    dealt = dealt.fillna({"core_blocks": 0, "other_blocks": 1}).filter(
        "other_blocks > 0"
    )

    in_core = col("family") == col("core_family")
    others = col("other_blocks")
    draw = F.hash("group", "id")
    block = when(in_core, others + pmod(draw, "core_blocks")).otherwise(
        pmod(draw, others)
    )
    n_partners = when(in_core, others).otherwise(others + col("core_blocks"))
    dealt = dealt.withColumn("block", block).withColumn(
        "partner", explode(sequence(lit(0), n_partners - 1))
    )
    tiles = dealt.withColumns(
        {
            "low_block": least("block", "partner"),
            "high_block": F.greatest("block", "partner"),
        }
    )
    return tiles.drop("core_family", "core_blocks", "other_blocks", "partner")


def local_component_roots(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each of a tile's ``ids``, the least one that the links between rows ``left`` and ``right`` lead to."""
    distinct, node = np.unique(ids, return_inverse=True)
    root = np.arange(len(distinct))
    left = node[left]
    right = node[right]
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        apart = root[left] != root[right]
        left = root[left[apart]]
        right = root[right[apart]]
    return distinct[root[node]]


def connected_components(links: DataFrame) -> DataFrame:
    """Store the ``root``, or least reachable id, of every ``id`` that is not itself a root.

    ``links`` has two id columns, in any order. Large-star and small-star steps (Kiveris et al., 2014) alternate until
    the graph is a set of stars, which takes a number of steps logarithmic in the length of its longest chain.
    """
    first, second = links.columns
    edges = links.select(
        F.greatest(first, second).alias("id"), least(first, second).alias("root")
    )
    while True:
        edges = materialize_compacted(edges.filter("id > root").distinct())
        down = edges.selectExpr("id AS key", "root AS id")
        up = edges.selectExpr("root AS key", "id")
        nodes = (
            down.union(up)
            .groupBy("key")
            .agg(F.min("id").alias("least"), count("*").alias("degree"))
        )
        if not nodes.filter("least < key AND degree > 1").count():
            return edges
        large = (
            with_representatives(down.union(up))
            .filter("id > key")
            .selectExpr("id AS key", "least(key, leader) AS id")
        )
        edges = with_representatives(large).selectExpr(
            "if(id = leader, key, id) AS id", "leader AS root"
        )
