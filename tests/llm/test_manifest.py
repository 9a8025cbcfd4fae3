"""The Merkle manifest against a plain recursive one, for trees of one and of several rounds of blocks."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tabml.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root of ``nodes`` and, for each, its siblings' digests as text, level by level."""
    at, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 8 * 8
            siblings[i].append("".join(nodes[first:place] + nodes[place + 1 : first + 8]))
            at[i] = place // 8
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return (nodes[0] if nodes else None), siblings


@pytest.mark.parametrize("sizes", [{None: 1}, {"b": 1, None: 9, "a": 4097, "é": 64, "": 8}])
def test_roots_and_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(name, (key * 7919) % size, digest(f"{name} {(key * 7919) % size}")) for name, size in sizes.items() for key in range(size)]
    frame = spark.createDataFrame(rows, "name string, key long, digest string").withColumn("claimed", F.when(F.col("key") == 3, F.sha2("digest", 256)).otherwise(F.col("digest")))
    built = manifest.build_manifest(frame.repartition(5))
    names = sorted(sizes, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: plain_tree([d for _, d in sorted((k, d) for n, k, d in rows if n == name)]) for name in names}
    root, above = plain_tree([trees[name][0] for name in names])
    assert built.root == root
    assert {r.name: r.root for r in built.parts.collect()} == {name: tree[0] for name, tree in trees.items()}
    place = {digest(f"{name} {key}"): (name, key) for name, size in sizes.items() for key in range(size)}
    proofs = manifest.proofs(built).withColumn("folded", manifest.folded(F.col("claimed"), F.col("path"))).collect()
    assert len(proofs) == len(rows)
    for r in proofs:
        name, key = place[r.digest]
        assert [step.siblings for step in r.path] == trees[name][1][key] + above[names.index(name)]
        assert r.key == key and r.part_root == trees[name][0] and (r.folded == root) == (key != 3)


def test_repeated_and_null_keys_and_empty_tables(spark):
    rows = spark.createDataFrame([("a", None, digest("x")), ("a", 1, digest("z")), ("a", 1, digest("y")), ("a", 1, digest("y"))], "name string, key long, digest string")
    rows = rows.withColumn("claimed", F.col("digest"))
    built = manifest.build_manifest(rows)
    nodes = [digest("x"), *sorted([digest("y"), digest("y"), digest("z")])]
    assert built.root == digest("".join(nodes))
    assert all(r.folded == built.root for r in manifest.proofs(built).select(manifest.folded(F.col("claimed"), F.col("path")).alias("folded")).collect())
    empty = manifest.build_manifest(rows.where("key > 5"))
    assert empty.root is None and manifest.proofs(empty).collect() == []


def test_record_digest_tells_nulls_and_borders_apart(spark):
    rows = [("a", None), ("a", ""), ("", "a"), ("a:1", "b"), ("ü", "1:a"), (None, "a")]
    frame = spark.createDataFrame(rows, "x string, y string")
    plain = ["".join("-" if v is None else f"{len(v.encode())}:{v}" for v in row) for row in rows]
    assert [r[0] for r in frame.select(manifest.record_digest(F.col("x"), F.col("y"))).collect()] == [digest(p) for p in plain]


def test_layout_uses_every_address_once_and_keeps_subtrees_together():
    for levels in (1, 2, 3, 5):
        places = sorted(a for level in manifest.addresses(levels) for a in level.tolist())
        assert places == list(range(manifest.node_count(levels)))
    lower = manifest.addresses(5)[2:]
    assert {a for level in lower for a in level[: len(level) // 64].tolist()} == set(range(9, 9 + 73))
