"""A Merkle manifest of a table: one digest that vouches for every row, and a proof for each row.

Rows are hashed to leaves. Within a part of the table (say, a language) the leaves lie in key order, and every eight
consecutive nodes are hashed to one until a single node is left, the part's root. The parts' roots, in order
of their names, are hashed the same way to the root of the table. A row's proof is the list of its siblings
from leaf to root; folding the row's present digest with them gives the root again, unless the row was changed.

Nodes are handled in blocks of at most 4096 neighbours. A task hashes a block to its own root and stores all its
nodes in a van Emde Boas layout: the tree is split at half its height, the upper half is stored first, then the
lower subtrees one after another, each laid out in the same way. A walk from a leaf to the root thus touches few
places, whatever the size of a cache line or a page. Block roots are the nodes of the next round of blocks,
so a part of any size takes few rounds and no task sees more than one block.

Leaves with equal keys are ordered by digest, null keys and parts come first. An empty table has no root and no proofs.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.sources.tables import work_path, write_and_reread

FAN = 8
BLOCK_HEIGHT = 4
BLOCK = FAN**BLOCK_HEIGHT
DIGEST = 64
TREES = "part long, block long, nodes binary, root string"
STEP = pa.struct([("place", pa.int32()), ("siblings", pa.string())])
PATHS = "part long, position long, digest string, key long, claimed string, path array<struct<place: int, siblings: string>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: each ``-`` if null, else its length in UTF-8 bytes, a colon and its text."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def node_count(levels: int) -> int:
    return (FAN**levels - 1) // (FAN - 1)


@cache
def addresses(levels: int) -> list[np.ndarray]:
    """Where each node of a complete tree is stored, for each level from the root down."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    upper = levels // 2
    subtrees = node_count(upper) + node_count(levels - upper) * np.arange(FAN**upper)
    return [*addresses(upper), *[(subtrees[:, None] + level).ravel() for level in addresses(levels - upper)]]


def height_of(nodes: int) -> int:
    """Levels above ``nodes`` neighbouring nodes of a part that has so many, at most those of a full block."""
    height = 0
    while FAN**height < min(nodes, BLOCK):
        height += 1
    return height


def build_block(digests: list[str], height: int) -> tuple[bytes, str]:
    """All nodes above and including ``digests`` in their layout, and the root."""
    place = addresses(height + 1)
    nodes = np.zeros(node_count(height + 1), f"S{DIGEST}")
    level = "".join(digests).encode()
    for depth in range(height, -1, -1):
        nodes[place[depth][: len(level) // DIGEST]] = np.frombuffer(level, f"S{DIGEST}")
        if depth:
            runs = range(0, len(level), FAN * DIGEST)
            level = "".join([hashlib.sha256(level[at : at + FAN * DIGEST]).hexdigest() for at in runs]).encode()
    return nodes.tobytes(), level.decode()


def sibling_paths(stored: bytes, size: int, height: int) -> list[list[tuple[int, str]]]:
    """For each of the block's ``size`` lowest nodes its place among its siblings and their digests, level by level upwards."""
    nodes = np.frombuffer(stored, f"S{DIGEST}")
    place = addresses(height + 1)
    paths: list[list[tuple[int, str]]] = [[]]
    for depth in range(1, height + 1):
        count = -(-size // FAN ** (height - depth))
        level = nodes[place[depth][:count]].tobytes().decode()
        below = []
        for i in range(count):
            first = i - i % FAN
            siblings = level[DIGEST * first : DIGEST * i] + level[DIGEST * (i + 1) : DIGEST * (first + FAN)]
            below.append([(i - first, siblings), *paths[i // FAN]])
        paths = below
    return paths


@dataclass
class Manifest:
    """``root`` is null for an empty table. ``parts`` has each part's number, name and root; the rest serves proofs."""

    root: str | None
    parts: DataFrame
    leaves: DataFrame
    leaf_trees: list[DataFrame]
    part_trees: list[DataFrame]


def _stored(frame: DataFrame, name: str) -> DataFrame:
    return write_and_reread(frame, work_path(frame.sparkSession, "manifest", name, fresh=True))


def numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows``, stored, with ``position``: their number from 0 in ``order``, found without gathering them in one task."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = _stored(sorted_rows.withColumn("at", F.monotonically_increasing_id()), name)
    # The upper bits of the generated id are the partition's number, so the totals are one row per partition.
    partition = F.shiftright("at", 33)
    earlier = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    totals = stored.groupBy(partition.alias("partition")).agg(F.count("*").alias("rows"))
    starts = totals.select("partition", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"))
    within = F.col("at") - F.shiftleft(partition, 33)
    joined = stored.withColumn("partition", partition).join(F.broadcast(starts), "partition")
    return joined.withColumn("position", F.col("rows_before") + within).drop("partition", "rows_before", "at")


def _trees(level: DataFrame) -> list[DataFrame]:
    """Blocks of every round, the lowest first. ``level``: ``part``, its number of nodes ``count``, ``position`` and ``digest``."""

    def build(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        part, block, count = key
        nodes, root = build_block(frame.sort_values("position")["digest"].tolist(), height_of(count))
        return pd.DataFrame({"part": [part], "block": [block], "nodes": [nodes], "root": [root], "count": [count]})

    rounds = []
    while True:
        block = F.floor(F.col("position") / BLOCK).alias("block")
        trees = _stored(level.groupBy("part", block, "count").applyInPandas(build, TREES + ", count long"), "trees")
        rounds.append(trees)
        open_parts = trees.where(F.col("count") > BLOCK)
        if open_parts.isEmpty():
            return rounds
        level = open_parts.select("part", F.ceil(F.col("count") / BLOCK).alias("count"), F.col("block").alias("position"), F.col("root").alias("digest"))


def _roots(rounds: list[DataFrame]) -> DataFrame:
    """``part`` and its root."""
    done = [trees.where(F.col("count") <= BLOCK).select("part", "root") for trees in rounds]
    return done[0] if len(done) == 1 else done[0].unionByName(_roots(rounds[1:]))


def build_manifest(rows: DataFrame) -> Manifest:
    """The manifest of ``rows``: ``name`` (of the part), ``key`` (long), ``digest`` and ``claimed``.

    ``claimed`` is a digest to be checked against the manifest later on, such as that of the same row read from a copy.
    """
    leaves = numbered(_stored(rows.select("name", "key", "digest", "claimed"), "rows"), ["name", "key", "digest", "claimed"], "leaves")
    parts = leaves.groupBy("name").agg(F.min("position").alias("start"), F.count("*").alias("count"))
    parts = _stored(numbered(parts, ["name"], "parts").withColumnRenamed("position", "part"), "numbered_parts")
    placed = leaves.join(parts.withColumnRenamed("name", "of"), F.col("name").eqNullSafe(F.col("of")))
    leaves = _stored(placed.select("part", "count", (F.col("position") - F.col("start")).alias("position"), "digest", "key", "claimed"), "placed")
    leaf_trees = _trees(leaves)
    parts = _stored(parts.select("part", "name").join(_roots(leaf_trees), "part"), "part_roots")
    part_trees = _trees(parts.select(F.lit(0).cast("long").alias("part"), F.lit(parts.count()).alias("count"), F.col("part").alias("position"), F.col("root").alias("digest")))
    root = _roots(part_trees).first()
    return Manifest(root and root["root"], parts, leaves, leaf_trees, part_trees)


def _paths(entries: DataFrame, trees: DataFrame, above: DataFrame) -> DataFrame:
    """Each entry's path to the root, given the paths of the block roots ``above`` (``part``, ``block``, ``path``)."""

    def retrieve(entries: pa.Table, trees: pa.Table) -> pa.Table:
        entries = entries.sort_by("position")
        count, stored = trees["count"][0].as_py(), trees["nodes"][0].as_py()
        upper = [(step["place"], step["siblings"]) for step in trees["path"][0].as_py()]
        paths = sibling_paths(stored, len(entries), height_of(count))
        steps = [step for path in paths for step in (*path, *upper)]
        places, siblings = zip(*steps, strict=True) if steps else ((), ())
        flat = pa.StructArray.from_arrays([pa.array(places, pa.int32()), pa.array(siblings, pa.string())], fields=list(STEP))
        offsets = np.arange(len(paths) + 1, dtype=np.int32) * (len(steps) // len(paths))
        columns = [entries[c] for c in ("part", "position", "digest", "key", "claimed")]
        return pa.table([*columns, pa.ListArray.from_arrays(pa.array(offsets), flat)], names=["part", "position", "digest", "key", "claimed", "path"])

    blocks = trees.drop("root").join(above, ["part", "block"])
    entries = entries.withColumn("block", F.floor(F.col("position") / BLOCK))
    return entries.groupBy("part", "block").cogroup(blocks.groupBy("part", "block")).applyInArrow(retrieve, PATHS)


def _all_paths(entries: DataFrame, rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Paths of ``entries`` through all ``rounds`` of blocks; ``above`` has the path of each part's root."""
    tops = rounds[0].where(F.col("count") <= BLOCK).select("part", "block").join(above, "part")
    if len(rounds) > 1:
        block_roots = rounds[0].where(F.col("count") > BLOCK).select(
            "part", F.col("block").alias("position"), F.col("root").alias("digest"), F.lit(None).cast("long").alias("key"), F.lit(None).cast("string").alias("claimed")
        )
        inner = _all_paths(block_roots, rounds[1:], above).select("part", F.col("position").alias("block"), "path")
        tops = _stored(tops.unionByName(inner), "block_paths")
    return _paths(entries, rounds[0], tops)


def proofs(manifest: Manifest) -> DataFrame:
    """Every leaf's proof: ``key``, ``digest``, ``claimed``, ``part_root`` and ``path``.

    A step of ``path`` holds a node's ``place`` among its siblings and the ``siblings``' digests in order.
    """
    parts = manifest.parts
    nothing = F.lit(None)
    roots = parts.select(F.lit(0).cast("long").alias("part"), F.col("part").alias("position"), F.col("root").alias("digest"), nothing.cast("long").alias("key"), nothing.cast("string").alias("claimed"))
    top = parts.sparkSession.range(1).select(F.lit(0).cast("long").alias("part"), F.expr("cast(array() as array<struct<place: int, siblings: string>>)").alias("path"))
    above = _stored(_all_paths(roots, manifest.part_trees, top).select(F.col("position").alias("part"), "path"), "part_paths")
    paths = _all_paths(manifest.leaves, manifest.leaf_trees, above)
    return paths.join(parts.select("part", F.col("root").alias("part_root")), "part").select("key", "digest", "claimed", "part_root", "path")


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's ``digest`` and its proof."""

    def up(node: Column, step: Column) -> Column:
        before = step["place"] * DIGEST
        siblings = step["siblings"]
        return F.sha2(F.concat(F.substring(siblings, F.lit(1), before), node, F.substring(siblings, before + 1, F.length(siblings))), 256)

    return F.aggregate(path, digest, up)
