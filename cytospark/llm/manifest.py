"""A Merkle manifest of a dataset: one root hash for all rows, and a proof for each row.

Every row is hashed to a leaf. The leaves of a group, in the order of their ids, are hashed eight at a
time into nodes, these again, and so on up to the group's root; the roots of the groups lead to the root
of the dataset the same way. Whoever has a row, the hashes beside its path and the root can tell whether
the row is still as it was.

Trees are built by superblocks of 4,096 nodes in a row (four levels). A first pass reduces each superblock to one node;
these form a far smaller list that is treated alike. On the way back every superblock meets the one path
that leads on from it (the outer nodes its rows need) in a cogroup, which builds the block's own levels
again and finishes proofs and checks there. So no task holds more than a superblock, however large a group.
"""

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cytospark.llm.tables import saved
from cytospark.operators.ranking import numbered

#: Nodes that are hashed together, and levels of the tree within a superblock.
FAN, LEVELS = 8, 4


def row_hash(*columns: Column) -> Column:
    """SHA-256 over all values: each with its length in bytes before it, ``-`` for null."""
    text = [c.cast("string") for c in columns]
    parts = (F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)
    return F.sha2(F.concat(*parts), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _tree(nodes: pd.DataFrame, levels: int) -> list[list[str]]:
    """The nodes of a superblock and the levels above them, up to its one node.

    ``size`` counts the nodes of the whole list. If there are more superblocks, a short last one still
    goes through all levels.
    """
    out = [list(nodes["node"])]
    go_on = nodes["size"].iloc[0] > FAN**levels
    while len(out[-1]) > 1 or (go_on and len(out) <= levels):
        below = out[-1]
        out.append([_hash("".join(below[i : i + FAN])) for i in range(0, len(below), FAN)])
    return out


def _paths(tree: list[list[str]], outer: str) -> list[str]:
    """For each node what stands beside its path: ``left.right`` for each level up to the root."""
    above = [outer]
    for level in reversed(tree[:-1]):
        runs = [level[i : i + FAN] for i in range(0, len(level), FAN)]
        above = [f"{''.join(run[:i])}.{''.join(run[i + 1 :])} {above[k]}" for k, run in enumerate(runs) for i in range(len(run))]
    return above


def _reduce(levels: int):
    """The one node of a superblock, as a node of the next list."""

    def work(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
        top = _tree(nodes.sort_values("at"), levels)[-1][0]
        size = -(-int(nodes["size"].iloc[0]) // FAN**levels)
        return pd.DataFrame({"list": [key[0]], "at": [key[1]], "node": [top], "size": [size]})

    return work


def _extend(levels: int):
    """Paths from every node of a superblock to the end of its list."""

    def work(key: tuple, nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("at")
        paths = _paths(_tree(nodes, levels), outer["path"].iloc[0])
        return pd.DataFrame({"list": nodes["list"], "at": nodes["at"], "path": paths, "top": outer["top"].iloc[0]})

    return work


def _finish(levels: int):
    """Proofs of a superblock's leaves, and the root that each received leaf leads to."""

    def work(key: tuple, leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        leaves = leaves.sort_values("at")
        proofs, folded = [], []
        for path, node in zip(_paths(_tree(leaves, levels), outer["path"].iloc[0]), leaves["received"], strict=True):
            beside = [level.split(".") for level in path.split()]
            proofs.append(_hash("".join(left + right for left, right in beside)))
            for left, right in beside:
                node = _hash(left + node + right)
            folded.append(node)
        out = leaves[["doc_id", "node"]].rename(columns={"node": "leaf"})
        return out.assign(subroot=outer["subroot"].iloc[0], root=outer["top"].iloc[0], proof_sha256=proofs, folded_root=folded)

    return work


def _by_block(nodes: DataFrame, levels: int) -> GroupedData:
    return nodes.groupBy("list", F.floor(F.col("at") / FAN**levels).alias("block"))


def _paths_from_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """For each superblock of ``nodes`` the ``path`` on from it and its list's ``top`` node.

    ``nodes`` has ``list, at, node, size``: lists of nodes, numbered from 0, with their lengths. The
    result is grouped like them, with the superblock's number in ``at``.
    """
    blocks = _by_block(nodes, levels).applyInPandas(_reduce(levels), "list long, at long, node string, size long")
    blocks = saved(blocks, "superblocks")
    if not blocks.where("size > 1").take(1):
        return blocks.select("list", "at", F.lit("").alias("path"), F.col("node").alias("top"))
    return _paths_from_nodes(blocks, levels)


def _paths_from_nodes(nodes: DataFrame, levels: int) -> DataFrame:
    """For each node the ``path`` from it to its list's ``top`` node."""
    outer = _paths_from_blocks(nodes, levels).groupBy("list", F.col("at").alias("block"))
    return _by_block(nodes, levels).cogroup(outer).applyInPandas(_extend(levels), "list long, at long, path string, top string")


def manifest(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    group: str = "lang",
    received: dict[str, Column] | None = None,
    levels: int = LEVELS,
) -> DataFrame:
    """Leaf, roots and proof for each row of ``docs``, and whether the row received elsewhere fits them.

    A leaf hashes ``columns``. Within each value of ``group`` leaves are ordered by ``doc_id``, then by
    their hash; groups follow by value, null first. ``received`` gives columns as another place has them,
    by name; without it the rows are checked as they are. A superblock has ``levels`` levels.

    Returns ``doc_id``, ``leaf``, ``subroot`` (of its group), ``root``, ``proof_sha256`` (over the hashes
    beside the row's path, from left to right and upwards), ``folded_root`` (where the received row leads
    to) and ``verified``. Null values, null ids and repeated rows have leaves like any others. Without
    rows there is no root and nothing is returned.
    """
    there = received or {}
    leaves = docs.select(
        F.col(group).cast("string").alias("group"),
        docs["doc_id"],
        row_hash(*(docs[f"`{c}`"] for c in columns)).alias("node"),
        row_hash(*(there.get(c, docs[f"`{c}`"]) for c in columns)).alias("received"),
    )
    leaves = numbered(leaves, ["group"], ["doc_id", "node"], "at")
    groups = numbered(leaves.groupBy("group").agg(F.count("*").alias("size")), [], ["group"], "list")
    groups = groups.select(F.col("group").alias("name"), "size", "list")
    leaves = leaves.join(groups, leaves["group"].eqNullSafe(groups["name"])).drop("group", "name")

    within = saved(_paths_from_blocks(leaves.select("list", "at", "node", "size"), levels), "paths")
    # The groups' roots are a list of their own, whose paths go on from those within the groups.
    tops = within.where("at = 0").select(F.lit(0).cast("long").alias("list"), F.col("list").alias("at"), F.col("top").alias("node"))
    across = _paths_from_nodes(tops.withColumn("size", F.lit(tops.count())), levels)
    across = across.select(F.col("at").alias("list"), F.col("path").alias("on"), F.col("top").alias("root"))
    path = F.concat("path", F.lit(" "), "on").alias("path")
    outer = within.join(across, "list").select("list", F.col("at").alias("block"), path, F.col("top").alias("subroot"), F.col("root").alias("top"))
    schema = StructType([docs.schema["doc_id"]])
    for name in ("leaf", "subroot", "root", "proof_sha256", "folded_root"):
        schema = schema.add(name, "string")
    out = _by_block(leaves, levels).cogroup(outer.groupBy("list", "block")).applyInPandas(_finish(levels), schema)
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
