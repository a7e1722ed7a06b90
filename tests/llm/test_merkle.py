"""The Merkle manifest against a tree built in one piece."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import merkle

SCHEMA = "doc_id long, source string, text string, copy string, leaf string, place string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves, fan_out):
    """The root of the leaves, and for each leaf its neighbours per level as (before, after)."""
    ways, nodes, under = [[] for _ in leaves], leaves, [[k] for k in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(k, min(k + fan_out, len(nodes))) for k in range(0, len(nodes), fan_out)]
        for run in runs:
            for at in run:
                for leaf in under[at]:
                    ways[leaf].append(("".join(nodes[k] for k in run if k < at), "".join(nodes[k] for k in run if k > at)))
        nodes, under = [h(*[nodes[k] for k in run]) for run in runs], [[x for k in run for x in under[k]] for run in runs]
    return nodes[0], ways


def expected(rows, fan_out):
    parts = {}
    for row in rows:
        parts.setdefault(row[1], []).append(row)
    names = sorted(parts, key=lambda s: (s is not None, (s or "").encode()))
    for part in parts.values():
        part.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(*r[:3]), leaf_of(*r[:2], r[3])))
    below = {name: tree([leaf_of(*r[:3]) for r in parts[name]], fan_out) for name in names}
    root, above = tree([below[name][0] for name in names], fan_out)
    found = []
    for name, outer in zip(names, above, strict=True):
        subroot, ways = below[name]
        for row, way in zip(parts[name], ways, strict=True):
            way, node = way + outer, leaf_of(*row[:2], row[3])
            for before, after in way:
                node = h(before, node, after)
            found.append((row[0], leaf_of(*row[:3]), subroot, root, h(*[x for step in way for x in step]), node, node == root))
    return found


# Made up for the test: parts of one row, of a full run and of several superblocks; nulls; repeated rows and ids.
ROWS = [(k, "big", f"t{k}", f"t{k}" if k % 3 else "T") for k in range(70)] + [(k, "run", "x", "x") for k in range(4)]
ROWS += [(None, "big", "n", "n"), (5, None, None, None), (6, "", "é\n", "E"), (7, "ünï", "a", "a"), (7, "big", "t7", "t7"), (1 << 60, "big", "", "")]


@pytest.mark.parametrize("shape", [merkle.Shape(2, 2), merkle.Shape(16, 3)])
def test_manifest_equals_a_tree_built_in_one_piece(spark, shape):
    for rows in (ROWS, ROWS[:1], ROWS[:20], ROWS[-4:-2]):
        table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
        found = merkle.merkle_manifest(table, ["doc_id", "source", "text"], {"text": "copy"}, shape=shape)
        assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected(rows, shape.fan_out)))


def test_kept_proofs_lead_to_the_root(spark):
    table = spark.createDataFrame([(*r, "x", "y") for r in ROWS], SCHEMA)
    for row in merkle.merkle_manifest(table, ["doc_id", "source", "text"], keep_proofs=True).collect():
        node = row.leaf
        for step in row.proof:
            node = h(step.before, node, step.after)
        assert node == row.root == row.folded_root and row.verified


def test_an_empty_table_has_an_empty_manifest(spark):
    table = spark.createDataFrame([], SCHEMA).withColumn("text", F.lit(None).cast("string"))
    assert merkle.merkle_manifest(table, ["doc_id", "text"]).count() == 0
