"""Pack tokenised documents into full sequences whose attention costs are alike.

The cost of a piece is estimated as linear plus quadratic in its length: the quadratic part is attention within the
piece, the linear part everything else. Pieces are taken longest first, each into the sequence of lowest cost so
far that has room for it. Where none has room for the whole piece, it is cut to fill the cheapest one, so every
sequence ends up full and no token is padding. What is left at the very end, less than one sequence, goes into
sequences whose lengths are powers of two.

A task packs its documents in chunks of some thousand sequences while it tokenises them, so no text is
shuffled and memory is bounded by the chunk and the longest document. Each task leaves less than one sequence,
and these rests are packed together by ever fewer tasks. Costs are balanced within a chunk: shuffle documents
that are sorted by length or source beforehand.

A null or empty text is a document of its end id alone. Repeated rows are packed as separate documents. An
empty table gives no rows. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.batches import rows_of
from tabml.llm.token_ids import encoder, tokenizer_json
from tabml.sources.tables import work_path, write_and_reread

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
])
PIECES_DDL = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"


def fill_sequences(
    lengths: list[int], capacity: int, linear: float, quadratic: float
) -> tuple[list[tuple[int, int, int, int, int]], list[tuple[int, int, int]]]:
    """Fill as many sequences of ``capacity`` tokens as pieces of ``lengths`` can fill, at balanced costs.

    Returns the parts placed, as (piece, start in the piece, length, sequence, offset), and the parts left over, as
    (piece, start, length), whose lengths add up to less than ``capacity``.
    """
    sequences = sum(lengths) // capacity
    waiting = [(-length, piece, 0) for piece, length in enumerate(lengths)]
    heapq.heapify(waiting)
    room, cost = [capacity] * sequences, [0.0] * sequences
    roomy = [(0.0, s) for s in range(sequences)]
    # Sequences too full for the current piece: by their room, to find them again once pieces are short enough, and by cost.
    tight_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    tight_by_cost: list[tuple[float, int]] = []
    placed, shortest = [], capacity + 1
    while waiting:
        negative, piece, start = heapq.heappop(waiting)
        length = -negative
        while shortest > length:
            shortest -= 1
            for s in tight_by_room[shortest]:
                if room[s] == shortest:
                    heapq.heappush(roomy, (cost[s], s))
        while roomy and room[roomy[0][1]] < length:
            entry = heapq.heappop(roomy)
            if room[entry[1]]:
                tight_by_room[room[entry[1]]].append(entry[1])
                heapq.heappush(tight_by_cost, entry)
        if roomy:
            taken, s = length, heapq.heappop(roomy)[1]
        else:
            while tight_by_cost and tight_by_cost[0][0] != cost[tight_by_cost[0][1]]:
                heapq.heappop(tight_by_cost)
            if not tight_by_cost:
                heapq.heappush(waiting, (negative, piece, start))
                break
            s = heapq.heappop(tight_by_cost)[1]
            taken = room[s]
            heapq.heappush(waiting, (taken - length, piece, start + taken))
        placed.append((piece, start, taken, s, capacity - room[s]))
        room[s] -= taken
        cost[s] += linear * taken + quadratic * taken * taken
        if taken == length:
            heapq.heappush(roomy, (cost[s], s))
    return placed, [(piece, start, -negative) for negative, piece, start in sorted(waiting)]


def powers_of_two(parts: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Place ``parts`` one after another into sequences of falling powers of two that hold exactly their tokens."""
    total, placed, sequence, offset = sum(part[2] for part in parts), [], 0, 0
    room = 1 << total.bit_length() - 1 if total else 0
    for piece, start, length in parts:
        while length:
            taken = min(length, room - offset)
            placed.append((piece, start, taken, sequence, offset))
            start, length, offset = start + taken, length - taken, offset + taken
            if offset == room:
                total -= room
                room, sequence, offset = 1 << total.bit_length() - 1 if total else 0, sequence + 1, 0
    return placed


class _Chunk:
    """Pieces waiting to be packed: (doc_id, start, number of tokens of the document, ids as bytes)."""

    def __init__(self, capacity: int, linear: float, quadratic: float, first_sequence: int, with_ids: bool):
        self.capacity, self.linear, self.quadratic = capacity, linear, quadratic
        self.next_sequence, self.with_ids = first_sequence, with_ids
        self.pieces: list[tuple[int | None, int, int, bytes]] = []
        self.tokens = 0

    def add(self, doc_id: int | None, start: int, doc_tokens: int, ids: bytes) -> None:
        """Take in ids of a document, in equal pieces if they are longer than a sequence."""
        count = len(ids) // 4
        cuts = [0, count] if count <= self.capacity else np.linspace(0, count, -(-count // self.capacity) + 1).astype(int).tolist()
        for begin, end in zip(cuts, cuts[1:]):
            self.pieces.append((doc_id, start + begin, doc_tokens, ids[4 * begin : 4 * end]))
        self.tokens += count

    def rows(self, parts: list[tuple], placed: bool) -> pa.RecordBatch:
        columns: list[list] = [[] for _ in PIECES]
        for piece, start, length, *place in parts:
            doc_id, before, doc_tokens, ids = self.pieces[piece]
            ids = ids[4 * start : 4 * (start + length)]
            sequence, offset = (self.next_sequence + place[0], place[1]) if placed else (None, None)
            kept = ids if self.with_ids or not placed else None
            for column, value in zip(columns, (doc_id, before + start, length, zlib.crc32(ids), doc_tokens, sequence, offset, kept)):
                column.append(value)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)

    def pack(self) -> pa.RecordBatch:
        """The rows of all sequences that the pieces fill; the rest stays."""
        placed, left = fill_sequences([len(p[3]) // 4 for p in self.pieces], self.capacity, self.linear, self.quadratic)
        batch = self.rows(placed, True)
        self.next_sequence += self.tokens // self.capacity
        self.pieces = [(p[0], p[1] + start, p[2], p[3][4 * start : 4 * (start + length)]) for i, start, length in left for p in [self.pieces[i]]]
        self.tokens %= self.capacity
        return batch

    def finish(self, last: bool) -> pa.RecordBatch:
        """The rows of what is left: placed if this is the ``last`` task of all, else with their ids, for another task."""
        parts = [(i, 0, len(p[3]) // 4) for i, p in enumerate(self.pieces)]
        return self.rows(powers_of_two(parts), True) if last else self.rows(parts, False)


def pack_balanced(
    docs: DataFrame,
    capacity: int = 4096,
    end_id: int = 2,
    tokenizer: str | None = None,
    model_width: int = 2048,
    chunk_sequences: int = 1024,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise ``docs`` and place every token in a sequence: one row per piece, with its sequence and offset.

    ``model_width`` sets how much attention weighs: in a transformer layer of that width, attention over n tokens costs
    n / (12 * width) of the rest. ``with_ids`` keeps the ids of each piece (little-endian unsigned 32-bit) in ``ids``.
    """
    spark = docs.sparkSession
    definition = tokenizer_json(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def packer(number: int, last: bool = False, tokenise: bool = False):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            encode = encoder(definition) if tokenise else None
            first = (number << 58) | (TaskContext.get().partitionId() << 32)
            chunk = _Chunk(capacity, 1.0, 1 / (12 * model_width), first, with_ids)
            for batch in batches:
                for row in rows_of(batch.columns):
                    if encode:
                        ids = encode(row[1]) + end
                        chunk.add(row[0], 0, len(ids) // 4, ids)
                    else:
                        chunk.add(*row)
                    if chunk.tokens >= chunk_sequences * capacity:
                        yield chunk.pack()
            yield chunk.pack()
            yield chunk.finish(last)

        return run

    def stored(frame: DataFrame) -> DataFrame:
        return write_and_reread(frame, work_path(spark, "balanced_packing", fresh=True))

    table = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packer(0, tokenise=True), PIECES_DDL))
    result, number = table.where("sequence_id is not null"), 0
    while True:
        left = table.where("sequence_id is null").select("doc_id", "start", "doc_tokens", "ids")
        tokens = left.agg(F.sum(F.length("ids")) / 4).first()[0]
        if not tokens:
            break
        tasks, number = -int(-tokens // (chunk_sequences * capacity)), number + 1
        table = stored(left.coalesce(tasks).mapInArrow(packer(number, last=tasks == 1), PIECES_DDL))
        result = result.unionByName(table.where("sequence_id is not null"))
    return result if with_ids else result.drop("ids")
