"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits, grouped transitively.

A fingerprint is the majority vote, bit by bit, of the hashes of a text's word
shingles. To find all pairs within ``max_distance`` bits, the fingerprint is split into
blocks; a close pair has changed bits in at most ``max_distance`` of them, so it agrees on
some choice of the others (the pigeonhole principle). Documents join on those blocks
and the Hamming distance is then verified.

Equal fingerprints are joined once, as one node. Within a block bucket every node is
first compared with the bucket's smallest, and only nodes still in different
components are compared with each other, so large groups of near copies make links in
proportion to their size. No link is lost.

Null and empty texts have no shingle and fingerprint zero, which is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.llm.batches import rows_of
from tabml.llm.components import components
from tabml.sources.tables import work_path, write_and_reread


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Fingerprint of a text's shingles, as an unsigned 64-bit integer."""
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    size = min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - size + 1].tolist()
    joined = b" ".join(words)
    ends = (ends[size - 1 :] - 1).tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends, strict=True)], "<u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, of each row of ``docs``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_fingerprint(t, shingle_words) for (t,) in rows_of([batch.column(1)])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, bits long")


def block_masks(max_distance: int, blocks: int) -> list[int]:
    """Signed 64-bit masks of every choice of ``blocks - max_distance`` blocks."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_distance)]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def blocks_for(count: int, max_distance: int) -> int:
    """The fewest blocks whose keys are wide enough that ``count`` random fingerprints would share them with about one other each."""
    blocks = max_distance + 1
    while blocks < 64 and 2 ** (64 * (blocks - max_distance) / blocks) < count:
        blocks += 1
    return blocks


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, blocks: int | None = None) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id``, the smallest ``doc_id`` linked to it, per row of ``docs``.

    More ``blocks`` make more rows but more selective keys; the groups are the same. By default their number follows from that
    of the distinct fingerprints.
    """
    if blocks is not None and blocks <= max_distance:
        raise ValueError("blocks must exceed max_distance")
    spark = docs.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        return write_and_reread(frame, work_path(spark, "simhash", fresh=True))

    prints = stored(fingerprints(docs, shingle_words))
    nodes = stored(prints.select("bits").distinct())
    blocks = blocks or blocks_for(nodes.count(), max_distance)
    masks = F.array(*[F.struct(F.lit(i).alias("part"), F.col("bits").bitwiseAND(F.lit(m)).alias("key"))
                      for i, m in enumerate(block_masks(max_distance, blocks))])
    keyed = nodes.select("bits", F.explode(masks).alias("k")).select("bits", "k.part", "k.key")
    buckets = keyed.groupBy("part", "key").agg(F.min("bits").alias("least"), F.max("bits").alias("most"))
    shared = stored(keyed.join(stored(buckets.where("least < most").drop("most")), ["part", "key"]))

    def close(a: str, b: str) -> Column:
        return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_distance

    stars = shared.where("bits <> least").where(close("bits", "least")).select(F.col("bits").alias("a"), F.col("least").alias("b"))
    known = components(stars)

    # Buckets whose nodes are not all in one component yet.
    labelled = shared.drop("least").join(known, F.col("bits") == F.col("node"), "left").select(
        "part", "key", "bits", F.coalesce("component", "bits").alias("component")
    )
    mixed = labelled.groupBy("part", "key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    labelled = stored(labelled.join(mixed.where("low < high").select("part", "key"), ["part", "key"]))
    other = labelled.select("part", "key", F.col("bits").alias("other"), F.col("component").alias("other_component"))
    condition = (
        (labelled["part"] == other["part"]) & (labelled["key"] == other["key"])
        & (F.col("component") < F.col("other_component")) & close("bits", "other")
    )
    links = labelled.join(other, condition).select(F.col("component").alias("a"), F.col("other_component").alias("b"))
    merged = components(links).select(F.col("node").alias("component"), F.col("component").alias("merged"))

    # Stored before they are joined, so that Spark can split the fingerprints of a very large group.
    groups = stored(
        nodes.join(known.withColumnRenamed("node", "bits"), "bits", "left")
        .withColumn("component", F.coalesce("component", "bits"))
        .join(merged, "component", "left")
        .select("bits", F.coalesce("merged", "component").alias("group"))
    )
    least = prints.groupBy("bits").agg(F.min("doc_id").alias("doc_id")).join(groups, "bits")
    smallest = least.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    # Stored before it is joined, so that Spark can split the rows of a very common fingerprint.
    found = stored(groups.join(smallest, "group").select("bits", "component_id"))
    return prints.join(found, "bits").select("doc_id", "bits", "component_id")
