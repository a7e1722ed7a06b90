"""A Merkle manifest: one digest for a whole dataset, and for every row the proof that it belongs to it.

Rows are the leaves of one tree per part of the dataset (a source, say), and the roots of these trees
are the leaves of the tree above.  A node is the SHA-256 of up to 16 neighbours' digests.

The work goes by superblocks, subtrees of 4096 neighbouring nodes.  On the way up each superblock
becomes one node of the next table, until one node is left: every table is thousands of times smaller
than the one before.  On the way down the nodes of a superblock are cogrouped with the one row that
holds what lies outside it: the neighbours on its own way to the root.  That task alone finishes the
local reduction, joins the proofs and folds them.  No task holds more than a superblock, however large
a part is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from shelfwise.operators.ranking import rank_within

from .storage import stored

SIBLINGS = "array<struct<before:string,after:string>>"
# ``tree`` names the part ("" is the tree of subroots), ``place`` counts its nodes from 0.
NODE = "tree string, place long, size long, digest string"
WAY = f"tree string, place long, subroot string, root string, way {SIBLINGS}"


class Shape(NamedTuple):
    """Neighbours under one node, and levels of the tree inside a superblock."""

    fan_out: int
    levels: int

    @property
    def block(self) -> int:
        return self.fan_out**self.levels


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts' texts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: Sequence[Column]) -> Column:
    """The digest of a row: of each value its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [column.cast("string") for column in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts])


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _reduce(digests: list[str], size: int, shape: Shape) -> tuple[list[list[tuple[str, str]]], str]:
    """For each level of a superblock its nodes' neighbours (before, after), and its top digest.

    ``size`` is the number of nodes of the whole tree: a tree of several superblocks reduces each by
    all levels, also one of a single node.
    """
    levels, height = [], 0
    while len(digests) > 1 or (size > shape.block and height < shape.levels):
        runs = [digests[k : k + shape.fan_out] for k in range(0, len(digests), shape.fan_out)]
        levels.append([("".join(run[:k]), "".join(run[k + 1 :])) for run in runs for k in range(len(run))])
        digests = [_hash("".join(run)) for run in runs]
        height += 1
    return levels, digests[0]


def _top(nodes: pd.DataFrame, shape: Shape) -> pd.DataFrame:
    nodes = nodes.sort_values("place")
    tree, place, size = nodes.tree.iat[0], nodes.place.iat[0] // shape.block, nodes["size"].iat[0]
    return pd.DataFrame(
        {"tree": [tree], "place": [place], "size": [-(-size // shape.block)], "digest": [_reduce(nodes.digest.tolist(), size, shape)[1]]}
    )


def _ways(nodes: pd.DataFrame, outer: pd.DataFrame, shape: Shape) -> pd.DataFrame:
    """Each node's neighbours on the way to the root, from those inside its superblock and outside it."""
    nodes = nodes.sort_values("place")
    levels, _ = _reduce(nodes.digest.tolist(), nodes["size"].iat[0], shape)
    above = [(step["before"], step["after"]) for step in outer.way.iat[0]]
    ways = [[level[k // shape.fan_out**h] for h, level in enumerate(levels)] + above for k in range(len(nodes))]
    return nodes[["tree", "place"]].assign(
        subroot=outer.subroot.iat[0], root=outer.root.iat[0],
        way=[[{"before": before, "after": after} for before, after in way] for way in ways],
    )


def _fold(nodes: pd.DataFrame, outer: pd.DataFrame, shape: Shape, keep_proofs: bool) -> pd.DataFrame:
    """Every leaf's proof, and the root that the received leaf gives with it."""
    found = _ways(nodes, outer, shape)
    nodes = nodes.sort_values("place")
    proofs, folded = [], []
    for way, node in zip(found.way, nodes.received, strict=True):
        siblings = []
        for step in way:
            siblings += step["before"], step["after"]
            node = _hash(step["before"] + node + step["after"])
        proofs.append(_hash("".join(siblings)))
        folded.append(node)
    return pd.DataFrame({
        "id": nodes.id, "leaf": nodes.digest, "subroot": found.subroot.tolist(), "root": found.root.tolist(),
        "proof_sha256": proofs, "folded_root": folded, "proof": found.way.tolist() if keep_proofs else None,
    })


def _by_block(nodes: DataFrame, shape: Shape):
    return nodes.groupBy("tree", F.expr(f"place div {shape.block}").alias("block"))


def _outside(nodes: DataFrame, shape: Shape) -> DataFrame:
    """For each node of a small table (see ``NODE``) its way to the root (see ``WAY``)."""
    largest = nodes.agg(F.max("size"), F.max("tree")).first()
    if largest[0] is None or (largest[0] == 1 and largest[1] == ""):
        nowhere = F.expr(f"cast(array() as {SIBLINGS})")
        return nodes.select("tree", "place", F.lit("").alias("subroot"), F.col("digest").alias("root"), nowhere.alias("way"))
    if largest[0] == 1:  # all parts are down to their subroots, which are the leaves of one more tree
        ranked = rank_within(nodes.select(F.col("tree").alias("part"), "digest"), [], [F.asc("part")])
        tops = ranked.select("part", F.lit("").alias("tree"), F.col("_rank").alias("place"), F.col("_size").alias("size"), "digest")
        tops = stored(tops, "merkle")
        ways = _climb(tops.drop("part"), shape)
        return tops.join(ways, ["tree", "place"]).select(
            F.col("part").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "way"
        )
    return _climb(nodes, shape)


def _above(nodes: DataFrame, shape: Shape) -> DataFrame:
    """For each superblock its way to the root."""
    tops = _by_block(nodes.select("tree", "place", "size", "digest"), shape).applyInPandas(lambda block: _top(block, shape), NODE)
    return _outside(stored(tops, "merkle"), shape)


def _climb(nodes: DataFrame, shape: Shape) -> DataFrame:
    outer = _above(nodes, shape).groupBy("tree", "place")
    return _by_block(nodes, shape).cogroup(outer).applyInPandas(lambda block, above: _ways(block, above, shape), WAY)


def merkle_manifest(
    rows: DataFrame,
    columns: Sequence[str],
    received: Mapping[str, str] | None = None,
    id_column: str = "doc_id",
    part_column: str = "source",
    keep_proofs: bool = False,
    shape: Shape = Shape(fan_out=16, levels=3),
) -> DataFrame:
    """One row per row of ``rows``: id, leaf, subroot, root, proof_sha256, folded_root, verified.

    ``leaf`` is the digest of ``columns`` (see ``row_digest``).  Leaves stand by id within their part, and
    parts by name, nulls first; rows that share an id stand by digest.  ``subroot`` is the root of the part
    and ``root`` that of the dataset.  A leaf's proof is the digests of its neighbours, level by level and
    from left to right; ``proof_sha256`` is their digest, and ``keep_proofs`` adds them as ``proof``
    (neighbours before and after the leaf's own node, for each level).

    ``received`` names for some columns those that hold a copy to be checked.  ``folded_root`` is the
    root that the copy gives with the proof, and ``verified`` whether it is the root.  Nulls are values
    like others, and an empty table gives an empty manifest.
    """
    received = received or {}
    leaves = rows.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.concat(F.lit("="), F.col(part_column).cast("string")), F.lit("-")).alias("tree"),  # null before all names
        row_digest([F.col(c) for c in columns]).alias("digest"),
        row_digest([F.col(received.get(c, c)) for c in columns]).alias("received"),
    )
    order = [F.asc_nulls_first("id"), F.asc("digest"), F.asc("received")]
    ranked = rank_within(stored(leaves, "merkle"), ["tree"], order)
    # Ids travel as text, since pandas would turn whole numbers beside nulls into floats.
    nodes = stored(
        ranked.withColumnsRenamed({"_rank": "place", "_size": "size"}).withColumn("id", F.col("id").cast("string")), "merkle"
    )
    outer = _above(nodes, shape).groupBy("tree", "place")
    schema = f"id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, proof {SIBLINGS}"
    found = _by_block(nodes, shape).cogroup(outer).applyInPandas(
        lambda block, above: _fold(block, above, shape, keep_proofs), schema
    )
    found = found.withColumns({
        "id": F.col("id").cast(rows.schema[id_column].dataType), "verified": F.col("folded_root") == F.col("root")
    })
    return found if keep_proofs else found.drop("proof")
