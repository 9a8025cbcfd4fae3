"""Token-id files with a keyed index: write documents' ids as flat binary shards and read them back by key.

Layout under the store's folder:

- ``ids/<shard>.bin``: the raw little-endian ids of consecutive documents, 16 bits each
  if the vocabulary allows, else 32. Nothing else is in the file, so trainers can map it.
- ``shards``: one row per shard with its file name and the number of ids before it.
- ``index/bucket=<n>``: one file per key bucket holding a minimal perfect hash function, and for each
  of its slots a 32-bit key fingerprint, the shard, and the offset and number of the ids.

A lookup hashes a key to its bucket and slot, compares the fingerprint and reads that range.
For keys in few buckets only the files of those are read, so one key costs one bucket however many
documents the store has. Absent keys are reported as not found, but for one in four billion, whose
fingerprint agrees by chance.

Documents are written in ascending ``doc_id``; a null or empty text has only the end id.
Of repeated keys every row is written and the first is indexed.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tabml.llm.batches import rows_of
from tabml.llm.token_ids import encoder, tokenizer_json

LOCATION = "doc_id long, shard string, number int, offset long, length long"
INDEX = "bucket int, levels binary, bits binary, slots binary"
# Up to this many buckets are named to the scan of the index; a lookup in more of them reads the whole index.
FEW_BUCKETS = 1000
SLOT = np.dtype([("fingerprint", "<u4"), ("shard", "<i4"), ("offset", "<i8"), ("length", "<i8")])


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-mixed unsigned 64-bit hash of integer keys."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64((seed * 2 + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Minimal perfect hash of distinct ``keys``: level sizes, and one bit per position of all levels.

    A level hashes the keys left over to one and a half times as many positions and sets the bits
    that exactly one key hits; keys that collide go on to the next level. A key's slot is
    the number of bits set before its own.
    """
    sizes, bits = [], []
    while len(keys):
        size = max(8, len(keys) * 3 // 2)
        at = mix(keys, len(sizes)) % np.uint64(size)
        alone = np.bincount(at.astype(np.int64), minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        keys = keys[~alone[at]]
    return np.array(sizes, np.int64), np.concatenate(bits) if bits else np.zeros(0, bool)


def hash_slots(keys: np.ndarray, sizes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Slot of each key, or -1 where no level has it."""
    rank = np.concatenate(([0], np.cumsum(bits)))
    slot, start = np.full(len(keys), -1, np.int64), 0
    for level, size in enumerate(sizes.tolist()):
        at = start + (mix(keys, level) % np.uint64(size)).astype(np.int64)
        slot = np.where((slot < 0) & bits[at], rank[at], slot)
        start += size
    return slot


def _file_system(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def write_store(docs: DataFrame, folder: str, end_id: int = 1, tokenizer: str | None = None, bucket_keys: int = 50_000) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) into a new store at ``folder``, on storage all executors share.

    Tasks name their shard files afresh on every attempt, and only the files of attempts
    that Spark committed are listed, so lost executors leave the store whole.
    """
    spark = docs.sparkSession
    definition = tokenizer_json(tokenizer)
    wide = _vocabulary_size(definition) > 2**16
    end = np.array([end_id], "<u4").tobytes()

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, at, out = encoder(definition), 0, None
        shard, number = uuid.uuid4().hex, TaskContext.get().partitionId()
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                system, path = _file_system(folder)
                system.create_dir(f"{path}/ids", recursive=True)
                out = system.open_output_stream(f"{path}/ids/{shard}.bin")
            lengths = []
            for (text,) in rows_of([batch.column(1)]):
                ids = encode(text) + end
                lengths.append(len(ids) // 4)
                out.write(ids if wide else np.frombuffer(ids, "<u4").astype("<u2").tobytes())
            offsets = at + np.concatenate(([0], np.cumsum(lengths)))
            at = int(offsets[-1])
            size = len(lengths)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([shard] * size), pa.array([number] * size, pa.int32()),
                 pa.array(offsets[:-1]), pa.array(lengths, pa.int64())],
                ["doc_id", "shard", "number", "offset", "length"],
            )
        if out is not None:
            out.close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write_shard, LOCATION).write.parquet(f"{folder}/locations")
    locations = spark.read.schema(LOCATION).parquet(f"{folder}/locations")

    # One row per shard file, so the running total is over few rows.
    shards = locations.groupBy("number", "shard").agg(F.sum("length").alias("ids"), F.count("*").alias("documents"))
    before = F.sum("ids").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1))
    shards.withColumn("start", F.coalesce(before, F.lit(0))).withColumn("id_bytes", F.lit(4 if wide else 2)).write.parquet(
        f"{folder}/shards"
    )

    def index_bucket(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["number", "offset"]).drop_duplicates("doc_id")
        keys = frame["doc_id"].to_numpy()
        sizes, bits = build_hash(keys)
        slots = np.empty(len(keys), SLOT)
        at = hash_slots(keys, sizes, bits)
        slots["fingerprint"][at] = mix(keys, 99) >> np.uint64(32)
        for name, column in (("shard", "number"), ("offset", "offset"), ("length", "length")):
            slots[name][at] = frame[column].to_numpy()
        row = {"bucket": key[0], "levels": sizes.tobytes(), "bits": np.packbits(bits).tobytes(), "slots": slots.tobytes()}
        return pd.DataFrame([row])

    buckets = max(1, -(-locations.count() // bucket_keys))
    keyed = locations.where("doc_id is not null").withColumn("bucket", _bucket(buckets))
    keyed.groupBy("bucket").applyInPandas(index_bucket, INDEX).withColumn("buckets", F.lit(buckets)).write.partitionBy("bucket").parquet(
        f"{folder}/index"
    )


def _vocabulary_size(definition: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition).get_vocab_size()


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int")


def look_up(keys: DataFrame, folder: str) -> DataFrame:
    """Where the ids of each distinct ``doc_id`` of ``keys`` lie: shard number, offset, length; absent keys give no row."""
    index = keys.sparkSession.read.schema(f"{INDEX}, buckets int").parquet(f"{folder}/index")
    first = index.select("buckets").first()
    buckets = first[0] if first else 1

    def find(key: tuple, wanted: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        if not len(index) or not len(wanted):
            return pd.DataFrame({"doc_id": [], "number": [], "offset": [], "length": []})
        row = index.iloc[0]
        sizes, slots = np.frombuffer(row["levels"], np.int64), np.frombuffer(row["slots"], SLOT)
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=int(sizes.sum())).astype(bool)
        ids = wanted["doc_id"].to_numpy()
        at = hash_slots(ids, sizes, bits)
        found = (at >= 0) & (slots["fingerprint"][at] == mix(ids, 99) >> np.uint64(32))
        hit = slots[at[found]]
        return pd.DataFrame({"doc_id": ids[found], "number": hit["shard"], "offset": hit["offset"], "length": hit["length"]})

    wanted = keys.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct().withColumn("bucket", _bucket(buckets))
    needed = [row["bucket"] for row in wanted.select("bucket").distinct().limit(FEW_BUCKETS + 1).collect()]
    if len(needed) <= FEW_BUCKETS:
        index = index.where(F.col("bucket").isin(needed))
    return wanted.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInPandas(find, "doc_id long, number int, offset long, length long")


def read_ids(places: DataFrame, folder: str, with_ids: bool = False) -> DataFrame:
    """Read the id ranges of :func:`look_up`: start in the whole store, number of ids and their CRC-32.

    ``with_ids`` adds the ids as an array.
    """
    shards = places.sparkSession.read.parquet(f"{folder}/shards").select("number", "shard", "start", "id_bytes")
    located = places.join(shards, "number").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "shard", "offset", "length", "id_bytes"
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _file_system(folder)
        name, file = None, None
        for frame in frames:
            rows = []
            for row in frame.itertuples(index=False):
                if row.shard != name:
                    name, file = row.shard, system.open_input_file(f"{path}/ids/{row.shard}.bin")
                data = file.read_at(row.length * row.id_bytes, row.offset * row.id_bytes)
                ids = np.frombuffer(data, f"<u{row.id_bytes}").astype("<u4")
                rows.append((row.doc_id, row.start, len(ids), zlib.crc32(ids.tobytes()), *([ids.astype(np.int32)] * with_ids)))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

    return located.repartitionByRange("shard", "offset").sortWithinPartitions("shard", "offset").mapInPandas(read, schema)


def open_store(spark: SparkSession, folder: str) -> DataFrame:
    """The store's shards: number, file name, documents, ids, and ids before it."""
    return spark.read.parquet(f"{folder}/shards")
