"""Groups of near-duplicate documents by BagMinHash signatures.

A document is the multiset of its word shingles.  BagMinHash (Ertl, 2018) gives it a signature
whose components agree between two documents with a probability equal to their weighted Jaccard
similarity: every shingle runs a Poisson process whose points carry a time and a component, and
a component keeps the earliest time.  Weights are cut into the intervals (0, 1], (1, 2], (2, 4],
(4, 8], ...; each has its own process, a weight reads the intervals below it whole and thins the
one it ends in.  Only the few points before the time at which a signature is surely complete are
ever made, so the cost hardly depends on the signature's length or on the weights.

Signatures are banded, and documents that share a band are compared exactly.  Comparing each with a
leader of its buckets joins most of them; only what is still in different groups is then compared in
full, in blocks of bounded size.  The links found make groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from .graph import connected_components
from .storage import stored
from .words import bags, hashes, in_parts, mixed, overlaps, shingles, split_words

_STEP = np.uint64(0xD1342543DE82EF95)
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 8_000_000  # about what one side of a block comparison holds
COLUMNS = 4096  # shingles counted at once


def bands_for(threshold: float, size: int, recall: float) -> tuple[int, int]:
    """(bands, rows): the longest rows with which two documents at ``threshold`` share a band of a
    signature of ``size`` components with probability ``recall`` at least."""
    rows = max(r for r in range(1, size + 1) if r == 1 or 1 - (1 - threshold**r) ** (size // r) >= recall)
    return size // rows, rows


def bag(text_hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: (hash, text, how often it occurs there), by text."""
    keys = mixed(text_hashes ^ mixed(texts.astype(np.uint64) + np.uint64(1)))
    _, first, counts = np.unique(keys, return_index=True, return_counts=True)
    order = np.argsort(texts[first], kind="stable")
    return text_hashes[first][order], texts[first][order], counts[order]


def signatures(
    elements: np.ndarray, texts: np.ndarray, weights: np.ndarray, n_texts: int, size: int
) -> np.ndarray:
    """BagMinHash signatures (n_texts x size); texts without elements keep infinity."""
    out = np.full((n_texts, size), np.inf)
    totals = np.bincount(texts, weights, n_texts)
    todo, margin = totals > 0, np.log(size) + 5.0
    while todo.any():
        inside = todo[texts]
        limits = np.divide(margin, totals, out=np.zeros(n_texts), where=todo)
        out[todo] = np.inf
        _fill(out, elements[inside], texts[inside], weights[inside], limits)
        todo &= np.isinf(out).any(axis=1)  # a component without a point yet: look further ahead
        margin *= 2
    return out


def _fill(out, elements, texts, weights, limits) -> None:
    """Keeps, per text and component, the earliest accepted point before the text's limit."""
    size = out.shape[1]
    level = 0
    while len(elements):
        low, high = (0, 1) if level == 0 else (1 << (level - 1), 1 << level)
        reach = weights > low
        elements, texts, weights = elements[reach], texts[reach], weights[reach]
        state = mixed(elements ^ mixed(np.full(1, level + 1, np.uint64)))
        text, weight, until = texts, weights, limits[texts]
        time = np.zeros(len(state))
        while len(state):
            state = state + _STEP
            draw = mixed(state)
            time = time - np.log(((draw >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / (
                size * (high - low)
            )
            on = time <= until
            state, text, weight, until, time = state[on], text[on], weight[on], until[on], time[on]
            place = mixed(state ^ _STEP)
            at = low + (place >> np.uint64(11)).astype(float) * 2.0**-53 * (high - low)
            held = (weight >= high) | (at <= weight)
            slot = text[held] * size + (place[held] % np.uint64(size)).astype(np.int64)
            np.minimum.at(out.reshape(-1), slot, time[held])
        level += 1


def _sign(id_column: str, text_column: str, width: int, bands: int, rows: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, text_column):
            words, bounds = split_words(pc.utf8_lower(batch.column(text_column)))
            word_hashes = hashes(words)
            elements, texts, weights = bag(*shingles(word_hashes, bounds, width))
            signs = signatures(elements, texts, weights, batch.num_rows, bands * rows)
            bits = signs.view(np.uint64).reshape(-1, bands, rows)
            keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), bits.shape[:2])
            for row in range(rows):
                keys = mixed(keys * _STEP + bits[:, :, row])
            held = np.flatnonzero(np.diff(bounds) > 0)
            data = word_hashes.tobytes()
            content = [hashlib.md5(data[8 * bounds[i] : 8 * bounds[i + 1]]).digest() for i in held]
            flat = pa.array(keys[held].reshape(-1).view(np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(held) + 1, dtype=np.int32) * bands), flat)
            ids = batch.column(id_column).take(pa.array(held))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(content, pa.binary()), lists], names=["id", "content", "keys"]
            )

    return run


def _bags(id_column: str, text_column: str, width: int) -> Callable:
    """Each document's bag of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, text_column):
            words, bounds = split_words(pc.utf8_lower(batch.column(text_column)))
            found = bags(*shingles(hashes(words), bounds, width), batch.num_rows)
            sizes = pa.array([len(one) // 8 for one in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), pa.array(found, pa.binary()), sizes], names=["id", "bag", "n"]
            )

    return run


def _compare_block(threshold: float) -> Callable:
    """Links of a block's ``left`` texts to texts of other groups: one for each text and group."""

    def run(block: pa.Table) -> pa.Table:
        ids, groups = block.column("id").to_numpy(), block.column("group").to_numpy()
        left = np.flatnonzero(block.column("left").to_numpy())
        held = [np.frombuffer(one.as_buffer(), np.uint64) for one in block.column("bag")]
        sizes = np.array([len(one) for one in held])
        _, shingle, texts = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
        common = texts > 1
        owner, keep = np.repeat(np.arange(len(held)), sizes), common[shingle]
        column, owner = (np.cumsum(common) - 1)[shingle[keep]], owner[keep]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        shared = np.zeros((len(left), len(held)), np.float32)
        for first in range(0, total := int(common.sum()), COLUMNS):
            a, b = np.searchsorted(column, (first, first + COLUMNS))
            has = np.zeros((len(held), min(COLUMNS, total - first)), np.float32)
            has[owner[a:b], column[a:b] - first] = 1
            shared += has[left] @ has.T
        shared = shared.astype(float)
        similar = shared / (sizes[left, None] + sizes - shared) >= threshold
        one, other = np.nonzero(similar & (groups[left, None] != groups))
        _, kept = np.unique(np.stack([one, groups[other]]), axis=1, return_index=True)
        return pa.table({"a": ids[left[one[kept]]], "b": ids[other[kept]]})

    return run


def _links_across(placed: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between texts that share a bucket and are in different groups.

    Of two such texts one at least is outside the bucket's largest group.  The texts outside, in
    blocks, are compared with all texts of the bucket, in blocks too, so that a group of any size
    is spread over tasks and a bucket with one group left costs nothing.
    """
    weight = F.greatest(F.lit(1 / BLOCK_TEXTS), F.col("n") / BLOCK_SHINGLES)
    buckets = (
        placed.join(bags.select("id", "n"), "id").groupBy("key", "group")
        .agg(F.sum(weight).alias("weight"), F.count("*").alias("texts"))
        .groupBy("key").agg(
            F.max_by("group", "weight").alias("largest"), F.ceil(F.sum("weight")).alias("blocks"),
            F.ceil(F.sum("weight") - F.max("weight")).alias("outer_blocks"), F.count("*").alias("groups"),
            F.sum("texts").alias("texts"),
        )
        .where("groups > 1 and texts > 2")  # two texts alone have met already
    )
    cells = (
        placed.join(buckets, "key")
        .withColumn("outside", F.expr("`group` <> largest"))
        .withColumn("outer_block", F.expr("pmod(xxhash64(id, 1), outer_blocks)"))
        .withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))
        .withColumn("cell", F.explode(F.expr("""
            array_union(
                sequence(block, block + (outer_blocks - 1) * blocks, blocks),
                if(outside, sequence(outer_block * blocks, outer_block * blocks + blocks - 1), array())
            )""")))
        .select("key", "cell", "id", "group", F.expr("outside and cell div blocks = outer_block").alias("left"))
    )
    return cells.join(bags.select("id", "bag").hint("merge"), "id").groupBy("key", "cell").applyInArrow(
        _compare_block(threshold), "a long, b long"
    )


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = 0.8,
    width: int = 5,
    size: int = 64,
    recall: float = 0.999,
    worthwhile: float = 0.1,
) -> DataFrame:
    """(id, group_id, n_links) for every document that has an id.

    ``group_id`` is the least id of the documents linked to it, directly or through others, by a
    weighted Jaccard similarity of ``threshold`` or more over lower-cased ``width``-word shingles;
    a document without such links is its own group.  ``n_links`` counts the verified links to
    other texts that hold the group together, and the copies of the same words under other ids.
    Null, empty and blank texts are never alike.  Two documents at ``threshold`` share a band with
    probability ``recall``, and all that share one end in the same group.  ``worthwhile`` only
    divides the work: comparisons with leaders go on while a pass adds more than this share of
    all links.  Ids must be integers; rows that share one count as one document.  Other columns of
    ``docs`` are ignored.
    """
    bands, rows = bands_for(threshold, size, recall)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    docs = docs.where("id is not null")
    signed = stored(
        docs.where("text is not null").mapInArrow(
            _sign("id", "text", width, bands, rows), "id long, content binary, keys array<long>"
        ),
        "signatures",
    )
    copies = stored(
        signed.join(
            signed.groupBy("content").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1"),
            "content",
        ).select("id", "first_id").where("id <> first_id").distinct(),
        "copies",
    )
    buckets = stored(
        signed.select("id", F.explode("keys").alias("key")).join(copies, "id", "left_anti"), "buckets"
    )
    shared = (
        buckets.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    )
    members = stored(buckets.join(shared, "key").select("id", "key", "low"), "members")
    bags = stored(
        docs.join(members.select("id").distinct().hint("merge"), "id", "left_semi").mapInArrow(
            _bags("id", "text", width), "id long, bag binary, n long"
        ).dropDuplicates(["id"]),
        "bags",
    )
    links = _linked(members, bags, threshold, worthwhile)
    groups = connected_components(links.select("a", "b").union(copies))
    degree = (
        links.select("a", "b").union(links.select("b", "a")).union(copies).union(copies.select("first_id", "id"))
        .groupBy(F.col("a").alias("node")).agg(F.count("*").alias("n_links"))
    )
    found = groups.join(degree, "node")
    return docs.select("id").distinct().join(found, F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("component", "id").alias("group_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def _linked(members: DataFrame, bags: DataFrame, threshold: float, worthwhile: float) -> DataFrame:
    """Verified links (a, b) that join all similar texts of each bucket.

    The first pass compares each member with the least id of its buckets, later ones with a leader
    drawn anew for each bucket, if that is in another group.  After a pass that adds no more than
    ``worthwhile`` of all links, what is still apart is compared in full.
    """
    pairs = members.where("id <> low").select(F.col("id").alias("a"), F.col("low").alias("b")).distinct()
    links, turn, total = None, 0, 0
    while True:
        # Pairs and candidates follow the data's size, so neither side may be broadcast.
        found = stored(
            pairs.join(bags.select(F.col("id").alias("a"), F.col("bag").alias("left")).hint("merge"), "a")
            .join(bags.select(F.col("id").alias("b"), F.col("bag").alias("right")).hint("merge"), "b")
            .mapInArrow(overlaps, "a long, b long, similarity double")
            .where(F.col("similarity") >= threshold).select("a", "b"),
            "linked",
        )
        links = found if links is None else links.union(found)
        new = found.count()
        total += new
        placed = members.join(connected_components(links), F.col("id") == F.col("node"), "left").select(
            "key", "id", F.coalesce("component", "id").alias("group")
        )
        if new <= worthwhile * total:
            return links.union(stored(_links_across(placed, bags, threshold), "linked"))
        turn += 1
        drawn = placed.groupBy("key").agg(
            F.min_by(F.struct("id", "group"), F.xxhash64("id", "key", F.lit(turn))).alias("leader"),
            F.min("group").alias("low"), F.max("group").alias("high"),
        ).where("low < high")
        pairs = placed.join(drawn, "key").where("group <> leader.group").select(
            F.greatest("id", "leader.id").alias("a"), F.least("id", "leader.id").alias("b")
        ).distinct()


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the least id.

    Rows without an id stay, and so do rows that repeat a kept id.
    """
    groups = near_duplicates(docs, id_column, text_column)
    dropped = groups.where("id <> group_id").select(F.col("id").alias(id_column))
    return docs.join(dropped, id_column, "left_anti").select(*docs.columns)
