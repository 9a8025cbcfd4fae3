"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents are cut into pieces no longer than a sequence. Pieces are spread over
partitions, each packed by best-fit decreasing, and a lower bound from
dual-feasible functions certifies each partition's sequence count. A partition whose
count is above its bound, or whose bound leaves more than one sequence's worth of space free, has a gap. It
gives up every sequence that has free space, the others only their emptiest. These
pieces are exchanged over fewer partitions and packed again, until the count meets the bound
of all pieces together, one partition holds what is left, or a round saves nothing.

Only piece lengths and keys move between tasks, never texts or ids. A null or
empty text is a document of its end id alone. Repeated rows are packed as separate
documents. Equal lengths are ordered by document and piece, so a rerun task gives
the same packing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.batches import rows_of
from tabml.llm.token_ids import encoder, tokenizer_json
from tabml.sources.tables import work_path, write_and_reread

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long"


def token_pieces(docs: DataFrame, capacity: int = 4096, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """Cut every document's ids (with ``end_id`` appended) into pieces of at most ``capacity``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    """
    definition = tokenizer_json(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition)
        for batch in batches:
            rows = []
            for doc_id, text in rows_of(batch.columns):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def sequence_lower_bound(lengths: np.ndarray, capacity: int, times: np.ndarray | None = None) -> int:
    """Fewest sequences that could hold ``lengths`` (each ``times`` times), by two families of dual-feasible functions.

    A dual-feasible function maps lengths to weights such that any set that fits one
    sequence weighs at most 1; the total weight is then a lower bound. The first family
    counts lengths over ``capacity - e`` as full and drops those under ``e``; the second
    rounds ``(k + 1) * length / capacity`` down to multiples of ``1 / k``.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, times, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    below = np.concatenate(([0], np.cumsum(counts)))
    below_sum = np.concatenate(([0], np.cumsum(counts * size)))
    e = np.arange(0, capacity // 2 + 1)
    full = below[-1] - below[capacity - e + 1]
    middle = below_sum[capacity - e + 1] - below_sum[e]
    best = int((full + -(-middle // capacity)).max())
    for k in range(1, 33):
        scaled = (k + 1) * size
        weight = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, int(-(-int((counts * weight).sum()) // (k * capacity))))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each length (given in falling order), and the free space of each sequence.

    Open sequences are kept by free space, with one bit per occupied amount, so the
    tightest fit is found without a scan.
    """
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    occupied, free = 0, []
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        fitting = occupied >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            own = by_free[space].pop()
            if not by_free[space]:
                occupied ^= 1 << space
        else:
            space, own = capacity, len(free)
            free.append(capacity)
        sequence[i], offset[i] = own, capacity - space
        free[own] = space - length
        by_free[free[own]].append(own)
        occupied |= 1 << free[own]
    return sequence, offset, np.array(free, np.int64)


def pack(pieces: DataFrame, capacity: int = 4096, partition_pieces: int = 50_000, rounds: int = 8) -> DataFrame:
    """Place ``pieces`` (columns of :func:`token_pieces`) into sequences of at most ``capacity`` ids.

    Adds ``sequence_id`` and ``offset``. ``partition_pieces`` bounds what one task packs.
    """
    spark = pieces.sparkSession

    def packed(left: DataFrame, parts: int, number: int) -> DataFrame:
        def pack_part(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
            frame = frame.sort_values(["length", "doc_id", "piece", "start"], ascending=[False, True, True, True])
            lengths = frame["length"].to_numpy()
            sequence, offset, free = best_fit_decreasing(lengths, capacity)
            if len(free) > sequence_lower_bound(lengths, capacity) or free.sum() >= capacity:
                given_up = free > 0
            else:
                given_up = np.arange(len(free)) == free.argmax()
                given_up &= free > 0
            base = (number << 56) | (int(key[0]) << 24)
            return frame.drop(columns="part").assign(
                sequence_id=base + sequence, offset=offset, given_up=given_up[sequence]
            )

        part = F.pmod(F.xxhash64("doc_id", "piece", F.lit(number)), F.lit(parts))
        return left.withColumn("part", part).groupBy("part").applyInPandas(pack_part, PLACED + ", given_up boolean")

    kept, before, left, result = None, None, pieces, None
    # At most one row per possible length.
    sizes = pieces.groupBy("length").count().toPandas()
    bound = sequence_lower_bound(sizes["length"].to_numpy(), capacity, sizes["count"].to_numpy())
    count, sealed_sequences = int(sizes["count"].sum()), 0
    for number in range(rounds):
        parts = max(1, -(-count // partition_pieces))
        path = work_path(spark, "packing", fresh=True)
        placed = write_and_reread(packed(left, parts, number), path)
        sequences = F.count_distinct("sequence_id")
        total, open_pieces, open_sequences = placed.agg(
            sequences, F.count_if("given_up"), F.count_distinct(F.when(F.col("given_up"), F.col("sequence_id")))
        ).first()
        if before is not None and total >= before:
            return result
        result = placed.drop("given_up") if kept is None else kept.unionByName(placed.drop("given_up"))
        if parts == 1 or not open_pieces or sealed_sequences + total == bound:
            return result
        sealed = placed.where(~F.col("given_up")).drop("given_up")
        kept = sealed if kept is None else kept.unionByName(sealed)
        left = placed.where("given_up").select(*pieces.columns)
        count, before = open_pieces, open_sequences
        sealed_sequences += total - open_sequences
    return result


def pack_documents(docs: DataFrame, capacity: int = 4096, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """Tokenise and pack ``docs``: one row per piece with its sequence and place in it."""
    pieces = token_pieces(docs, capacity, end_id, tokenizer)
    return pack(write_and_reread(pieces, work_path(docs.sparkSession, "token_pieces", fresh=True)), capacity)
