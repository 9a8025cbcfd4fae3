"""Align two tokenizers over a corpus: which tokens of one cover the same text as which tokens of the other, and how often.

Both tokenizers' ids of a text are cut into groups wherever a token of each ends at the same byte. Every pair of ids
within a group is a link. How many documents have a pair linked tells good correspondences from chance ones.

A first pass aligns the documents and counts pairs task by task. The distinct pairs get a minimal perfect hash, in buckets
that fit a task: each pair has a slot of its own, where its key is kept for verification. Counts are vectors with one
number per slot, added up in a tree. The second pass aligns the documents again and looks the counts of their
links up. Workers keep up to ``CACHED_BUCKETS`` buckets; a corpus with more pairs has them read again for each chunk of text.

A worker aligns the texts of a chunk together, as arrays of ids and of the bytes at which they end. The byte-level ids
come from ``tiktoken``, loaded with the vocabulary of the ``tokenizers`` file: it gives the same ids in a sixth of the time.

A document whose text is null, empty, or not given back byte for byte by both vocabularies has no tokens. Repeated
rows count as documents of their own. An empty table gives no rows.
"""

from __future__ import annotations

import json
import os
from collections import OrderedDict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.batches import rows_of
from tabml.llm.token_store import build_hash, hash_slots
from tabml.sources.tables import work_path, write_and_reread

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: How byte-level vocabularies split texts before merging bytes. Possessive, so that long runs cost no backtracking.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
CACHED_BUCKETS = 12
#: Texts are aligned and looked up together until they have this many characters.
CHUNK_CHARACTERS = 1_000_000


def _byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves, others follow from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Aligned:
    """The ids of some texts one after another, and the links between them. Bounds have one entry more than there are texts."""

    a: np.ndarray
    b: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    a_bounds: np.ndarray
    b_bounds: np.ndarray
    group_bounds: np.ndarray
    pairs: np.ndarray
    pair_bounds: np.ndarray


class Aligner:
    """Aligns texts with a byte-level vocabulary (A, a ``tokenizers`` definition) and a piece vocabulary (B, a ``sentencepiece`` model)."""

    def __init__(self, definition: str, model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        byte_of = _byte_characters()
        described = json.loads(definition)
        special = {token["id"] for token in described["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in described["model"]["vocab"].items() if i not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.b_sizes = np.array([len(token) for token in self.b_bytes])
        # Every id as text before a comma, a bar and a semicolon.
        self.numerals = [f"{i}{mark}" for mark in ",|;" for i in range(1 << 16)]

    def __call__(self, texts: list[str | None]) -> Aligned:
        """Align ``texts``, each behind the space that both vocabularies expect; those with lost bytes have no ids."""
        a_ids, b_ids = [], self.b.encode([text or "" for text in texts], num_threads=1)
        for i, text in enumerate(texts):
            whole = " " + text if text else ""
            # Bytes are all that the byte-level vocabulary merges, so only the pieces can lose any.
            if b"".join([self.b_bytes[piece] for piece in b_ids[i]]) != whole.encode():
                whole, b_ids[i] = "", []
            a_ids.append(self.a.encode_ordinary(whole))
        a_bounds, b_bounds = _bounds([len(ids) for ids in a_ids]), _bounds([len(ids) for ids in b_ids])
        a = np.fromiter(chain.from_iterable(a_ids), np.int64, a_bounds[-1])
        b = np.fromiter(chain.from_iterable(b_ids), np.int64, b_bounds[-1])
        a_end, b_end = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        # A token's group is the number of places before its end at which a token of each vocabulary ends.
        ends = np.zeros((2, a_end[-1] + 1 if len(a) else 1), bool)
        ends[0, a_end] = True
        ends[1, b_end] = True
        shared = ends.all(0)
        a_last, b_last = shared[a_end], shared[b_end]
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        # Each A id is linked with the run of B ids in its group.
        b_start = _bounds(np.bincount(b_group))
        times = np.diff(b_start)[a_group]
        links = _bounds(times)
        partner = np.arange(links[-1]) + np.repeat(b_start[a_group] - links[:-1], times)
        groups = np.concatenate((a_group, [a_last.sum()]))[a_bounds]
        return Aligned(a, b, a_group, b_group, a_bounds, b_bounds, groups, np.repeat(a, times) << 16 | b[partner], links[a_bounds])

    def written_groups(self, found: Aligned) -> list[str]:
        """The groups of each text as ``5,6|7;8|9,3``: A ids, a bar, B ids, with a semicolon between groups."""
        size = len(found.a) + len(found.b)
        marked = np.empty(size, np.int64)
        # A group's A ids come after the B ids of all earlier groups, its B ids after its own A ids.
        a_place = np.arange(len(found.a)) + _bounds(np.bincount(found.b_group))[found.a_group]
        b_place = np.arange(len(found.b)) + _bounds(np.bincount(found.a_group))[found.b_group + 1]
        marked[a_place] = found.a + (np.diff(found.a_group, append=-1) != 0) * (1 << 16)
        marked[b_place] = found.b + (np.diff(found.b_group, append=-1) != 0) * (2 << 16)
        bounds = (found.a_bounds + found.b_bounds).tolist()
        numbers = marked.tolist()
        return ["".join([self.numerals[n] for n in numbers[begin:end]])[:-1] for begin, end in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    """The worker's aligner, kept from task to task."""
    return Aligner(definition, model)


def _bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where each of several runs begins and the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def _added(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs with their counts added up."""
    distinct, place = np.unique(np.concatenate(pairs), return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, place, np.concatenate(counts))
    return distinct, total


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows, whose last value is a text, until the texts have ``CHUNK_CHARACTERS``."""
    chunk, characters = [], 0
    for batch in batches:
        for row in rows_of(batch.columns):
            chunk.append(row)
            characters += len(row[-1] or "")
            if characters >= CHUNK_CHARACTERS:
                yield chunk
                chunk, characters = [], 0
    if chunk:
        yield chunk


class PairCounts:
    """Looks up how many documents have a pair linked, and whether no pair of the same A id has more."""

    def __init__(self, files: list[str], highest: np.ndarray):
        self.files, self.highest = files, highest
        self.buckets: OrderedDict[int, tuple[np.ndarray, ...]] = OrderedDict()

    def bucket(self, number: int) -> tuple[np.ndarray, ...]:
        if number not in self.buckets:
            import pyarrow.parquet as pq
            from pyarrow import fs

            system, path = fs.FileSystem.from_uri(self.files[number])
            row = pq.read_table(system.open_input_file(path)).to_pylist()[0]
            sizes = np.frombuffer(row["levels"], np.int64)
            bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=int(sizes.sum())).astype(bool)
            self.buckets[number] = sizes, bits, np.frombuffer(row["keys"], "<u4"), np.frombuffer(row["counts"], "<i8")
            if len(self.buckets) > CACHED_BUCKETS:
                self.buckets.popitem(last=False)
        self.buckets.move_to_end(number)
        return self.buckets[number]

    def __call__(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros(len(pairs), np.int64)
        own = pairs % len(self.files)
        for number in np.unique(own).tolist():
            here = np.flatnonzero(own == number)
            sizes, bits, keys, values = self.bucket(number)
            slots = hash_slots(pairs[here], sizes, bits)
            if (slots < 0).any() or (keys[slots] != pairs[here]).any():
                raise LookupError("the documents have pairs that were not counted: they changed between the two passes")
            counts[here] = values[slots]
        return counts, counts == self.highest[pairs >> 16]


def _count_pairs(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """``pair``, the number of ``documents`` of a ``task`` that have it; a pair may come several times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        align, task = _aligner(definition, model), TaskContext.get().partitionId()
        pairs, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

        def counted() -> pa.RecordBatch:
            columns = [pa.array(pairs[0]), pa.array(counts[0]), pa.array(np.full(len(pairs[0]), task, np.int64))]
            return pa.RecordBatch.from_arrays(columns, ["pair", "documents", "task"])

        for chunk in _chunks(batches):
            found = align([text for (text,) in chunk])
            document = np.repeat(np.arange(len(chunk)), np.diff(found.pair_bounds))
            once = np.unique(document << 32 | found.pairs) & 0xFFFFFFFF
            pairs.append(once)
            counts.append(np.ones(len(once), np.int64))
            if sum(map(len, pairs)) > 4_000_000:
                merged = _added(pairs, counts)
                pairs, counts = [merged[0]], [merged[1]]
                if len(pairs[0]) > 2_000_000:
                    yield counted()
                    pairs, counts = [pairs[0][:0]], [counts[0][:0]]
        merged = _added(pairs, counts)
        pairs, counts = [merged[0]], [merged[1]]
        yield counted()

    return docs.select("text").mapInArrow(count, "pair long, documents long, task long")


def _store_counts(partial: DataFrame, folder: str, bucket_pairs: int, branch_rows: int) -> int:
    """Hash the distinct pairs of ``partial``, add their counts up and write one file per bucket; returns the number of buckets."""
    distinct = write_and_reread(partial.select("pair").distinct(), f"{folder}/pairs")
    buckets = max(1, -(-distinct.count() // bucket_pairs))
    branches = max(1, -(-partial.count() // (buckets * branch_rows)))
    bucket = F.pmod("pair", F.lit(buckets)).alias("bucket")

    def hash_bucket(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        pairs = frame["pair"].to_numpy()
        sizes, bits = build_hash(pairs)
        keys = np.empty(len(pairs), "<u4")
        keys[hash_slots(pairs, sizes, bits)] = pairs
        return pd.DataFrame([{"bucket": key[0], "levels": sizes.tobytes(), "bits": np.packbits(bits).tobytes(), "keys": keys.tobytes()}])

    hashes = distinct.withColumn("bucket", bucket).groupBy("bucket").applyInPandas(hash_bucket, "bucket long, levels binary, bits binary, keys binary")
    hashes = write_and_reread(hashes, f"{folder}/hashes")

    def add_pairs(key: tuple, frame: pd.DataFrame, hashes: pd.DataFrame) -> pd.DataFrame:
        row = hashes.iloc[0]
        sizes = np.frombuffer(row["levels"], np.int64)
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=int(sizes.sum())).astype(bool)
        counts = np.zeros(len(row["keys"]) // 4, "<i8")
        np.add.at(counts, hash_slots(frame["pair"].to_numpy(), sizes, bits), frame["documents"].to_numpy())
        return pd.DataFrame([{"bucket": key[0], "branch": key[1], "counts": counts.tobytes()}])

    def add_vectors(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(counts, "<i8") for counts in frame["counts"])
        return pd.DataFrame([{"bucket": key[0], "branch": key[1], "counts": total.tobytes()}])

    vectors = "bucket long, branch long, counts binary"
    branched = partial.select("pair", "documents", bucket, F.pmod("task", F.lit(branches)).alias("branch"))
    spread = hashes.withColumn("branch", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(branches - 1).cast("long"))))
    present = spread.join(branched.select("bucket", "branch").distinct(), ["bucket", "branch"], "left_semi")
    sums = branched.groupBy("bucket", "branch").cogroup(present.groupBy("bucket", "branch")).applyInPandas(add_pairs, vectors)
    while branches > 1:
        sums = write_and_reread(sums, f"{folder}/sums-{branches}")
        branches = -(-branches // 16)
        sums = sums.groupBy("bucket", F.pmod("branch", F.lit(branches)).alias("branch")).applyInPandas(add_vectors, vectors)
    whole = hashes.join(sums.select("bucket", "counts"), "bucket").withColumn("folder", F.col("bucket"))
    whole.repartition("bucket").write.partitionBy("folder").parquet(f"{folder}/counts")
    return buckets


def _highest_counts(stored: DataFrame, vocabulary: int) -> np.ndarray:
    """For each A id the number of documents of its commonest pair. At most one row per id comes to the driver."""

    def best(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for keys, counts in zip(frame["keys"], frame["counts"]):
                a = np.frombuffer(keys, "<u4") >> 16
                highest = np.zeros(vocabulary, np.int64)
                np.maximum.at(highest, a, np.frombuffer(counts, "<i8"))
                seen = np.flatnonzero(highest)
                yield pd.DataFrame({"a": seen, "documents": highest[seen]})

    found = stored.select("keys", "counts").mapInPandas(best, "a long, documents long").groupBy("a").agg(F.max("documents").alias("documents")).toPandas()
    highest = np.zeros(vocabulary, np.int64)
    highest[found["a"].to_numpy(np.int64)] = found["documents"].to_numpy(np.int64)
    return highest


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def align_documents(
    docs: DataFrame, tokenizers: str | None = None, bucket_pairs: int = 1_000_000, branch_rows: int = 2_000_000
) -> DataFrame:
    """Align the texts of ``docs`` (``doc_id``, ``text``) under both vocabularies of the folder ``tokenizers``.

    Per row: numbers of A and B ids, groups and links; ``n_best``, the links whose pair is as common as any of its A id;
    ``count_sum``, the documents having each link's pair, added up; and ``groups``, such as ``5,6|7;8|9,3`` (A ids, B ids).
    ``tokenizers`` defaults to ``$TOKENIZER_DIR``. A bucket has about ``bucket_pairs`` pairs, and a task adds up about ``branch_rows`` counts.
    """
    spark = docs.sparkSession
    source = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(source, BYTE_LEVEL_FILE), encoding="utf-8") as file:
        definition = file.read()
    with open(os.path.join(source, PIECE_FILE), "rb") as file:
        model = file.read()
    folder = work_path(spark, "token_alignment", fresh=True)
    partial = write_and_reread(_count_pairs(docs, definition, model), f"{folder}/partial")
    buckets = _store_counts(partial, folder, bucket_pairs, branch_rows)
    stored = spark.read.schema("bucket long, keys binary, counts binary").parquet(f"{folder}/counts")
    named = dict(stored.select("bucket", F.col("_metadata.file_path")).collect())
    files = [named.get(number, "") for number in range(buckets)]
    highest = _highest_counts(stored, 1 << 16)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, counts = _aligner(definition, model), PairCounts(files, highest)
        names = [field.split()[0] for field in ALIGNED.split(", ")]
        for chunk in _chunks(batches):
            found = aligner([text for _, text in chunk])
            distinct, place = np.unique(found.pairs, return_inverse=True)
            documents, best = counts(distinct)
            numbers = [np.diff(bounds) for bounds in (found.a_bounds, found.b_bounds, found.group_bounds, found.pair_bounds)]
            sums = [np.diff(_bounds(values[place])[found.pair_bounds]) for values in (best, documents)]
            ids = pa.array([doc_id for doc_id, _ in chunk], pa.int64())
            columns = [ids, *[pa.array(n) for n in numbers + sums], pa.array(aligner.written_groups(found), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)
