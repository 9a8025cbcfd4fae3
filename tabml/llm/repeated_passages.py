"""Remove passages that an earlier document already has, found by hashes of word windows.

A passage repeats if ``window`` consecutive words also start in a document with a smaller
``doc_id``. Windows are compared in two steps, so that most are never moved:

1. Of the short prefixes that start within each window only the one with the smallest hash is looked at, so equal
   windows choose the same one. Windows whose prefix is in only one text can't repeat and are dropped here.
2. The other windows are grouped by a hash of all their words, and each group's smallest ``doc_id`` is found by
   partial aggregation, however many windows are equal.
3. The windows of later documents are marked; runs of marked windows are the maximal repeats, and
   their words are removed.

Copies of a whole text are collapsed into the smallest ``doc_id`` beforehand. Prefixes have 64-bit hashes and
windows 95-bit hashes; the words behind equal hashes are not compared.

Words are separated by ASCII white space and kept unchanged. A null or empty text has no words. Of rows that
repeat a ``doc_id``, equal ones get equal results; a window that only repeats under its own ``doc_id`` stays.
Rows without a ``doc_id`` have no place in the order of documents: they are returned whole, and nothing is removed because of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.batches import rows_of
from tabml.sources.tables import work_path, write_and_reread

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Odd multipliers of the two polynomial hashes, with their inverses modulo 2**64.
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_INVERSES = tuple(pow(b, -1, 2**64) for b in _BASES)
#: Longer words are hashed one by one: polynomials modulo 2**64 have equal values for some pairs of long words.
_LONG_WORD = 64
_powers: dict[int, np.ndarray] = {}


def _power(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2**64."""
    if base not in _powers or len(_powers[base]) < count:
        size = max(1 << 16, 1 << (count - 1).bit_length())
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:count]


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int) -> np.ndarray:
    """Hash of each run ``values[start:end]``: a polynomial that does not depend on where the run is."""
    base, inverse = _BASES[which], _INVERSES[which]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * _power(base, len(values)))))
    x = (sums[ends] - sums[starts]) * _power(inverse, len(values) + 1)[starts]
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in UTF-8 bytes."""
    space = np.concatenate(([True], _SPACE[data], [True]))
    return np.flatnonzero(space[:-1] & ~space[1:]), np.flatnonzero(~space[:-1] & space[1:])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
    """64-bit hash of each word."""
    hashes = _run_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends, which) + (ends - starts).astype(np.uint64)
    for i in np.flatnonzero(ends - starts > _LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]], seed=which)
    return hashes


def gram_hashes(hashes: np.ndarray, size: int, which: int = 0) -> np.ndarray:
    """Hash of every run of ``size`` words."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    return _run_hashes(hashes, starts, starts + size, which)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _chosen_prefixes(data: np.ndarray, window: int, prefix: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word starts and ends, word hashes, and the prefix hash chosen by every window of the text."""
    starts, ends = word_spans(data)
    if len(starts) < window:
        return starts, ends, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = word_hashes(data, starts, ends)
    return starts, ends, hashes, sliding_minimum(gram_hashes(hashes, prefix), window - prefix + 1)


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def remove_repeats(docs: DataFrame, window: int = 50, prefix: int = 16) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): how much of it repeats, and what is left.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the words left, joined by one space) and ``removed``,
    the removed runs of words as pairs of first word and length.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        return write_and_reread(frame, work_path(spark, "repeats", fresh=True))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for (text,) in rows_of([batch.column(2)]):
                data = _bytes(text)
                starts, _, _, chosen = _chosen_prefixes(data, window, prefix)
                whole = hashlib.sha256(b" ".join(data.tobytes().split())).hexdigest()
                found.append((len(starts), whole, np.unique(chosen).view(np.int64)))
            counts, hashes, prefixes = zip(*found, strict=True) if found else ([], [], [])
            columns = [*batch.columns[:2], pa.array(counts, pa.int64()), pa.array(hashes, pa.string()), pa.array(prefixes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_words", "whole_sha256", "prefixes"])

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text_key", "start", "high", "low"]
        for batch in batches:
            sizes, parts = [], [(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int32))]
            for text, shared in rows_of(batch.columns[2:]):
                data = _bytes(text)
                starts, ends, hashes, chosen = _chosen_prefixes(data, window, prefix)
                at = np.flatnonzero(np.isin(chosen, np.array(shared, np.int64).view(np.uint64)))
                sizes.append(len(at))
                if len(at):
                    other = gram_hashes(word_hashes(data, starts, ends, 1), window, 1)[at] >> np.uint64(33)
                    parts.append((at.astype(np.int32), gram_hashes(hashes, window)[at].view(np.int64), other.astype(np.int32)))
            keys = [pa.array(np.repeat(c.to_numpy(zero_copy_only=False), sizes)) for c in batch.columns[:2]]
            yield pa.RecordBatch.from_arrays([*keys, *[pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)]], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, repeats in rows_of(batch.columns[2:]):
                words = _bytes(text).tobytes().split()
                change = np.zeros(len(words) + 1, np.int32)
                np.add.at(change, repeats, 1)
                np.add.at(change, np.array(repeats) + window, -1)
                gone = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0]))))
                runs = [{"first": int(a), "length": int(b - a)} for a, b in edges.reshape(-1, 2)]
                kept = b" ".join([words[i] for i in np.flatnonzero(~gone)])
                found.append((int(gone.sum()), hashlib.sha256(kept).hexdigest(), runs))
            counts, hashes, runs = zip(*found, strict=True) if found else ([], [], [])
            run = pa.struct([("first", pa.int64()), ("length", pa.int64())])
            columns = [*batch.columns[:2], pa.array(counts, pa.int64()), pa.array(hashes, pa.string()), pa.array(runs, pa.list_(run))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_removed", "kept_sha256", "removed"])

    key = "doc_id long, text_key long"
    runs = "removed array<struct<first: long, length: long>>"
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    texts = stored(rows.mapInArrow(summarise, f"{key}, n_words long, whole_sha256 string, prefixes array<long>"))

    # Copies of a text with a smaller doc_id repeat from end to end.
    first = texts.where(F.col("n_words") >= window).groupBy("whole_sha256").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    texts = texts.join(stored(first.where("copies > 1").drop("copies")), "whole_sha256", "left").withColumn("copy", F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False)))
    prefixes = texts.where(~F.col("copy") & F.col("doc_id").isNotNull()).select("doc_id", "text_key", F.explode("prefixes").alias("prefix"))
    prefixes = stored(prefixes)
    shared = prefixes.groupBy("prefix").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("prefix")
    by_text = prefixes.join(stored(shared), "prefix").groupBy("doc_id", "text_key").agg(F.collect_set("prefix").alias("shared"))
    suspects = stored(rows.join(stored(by_text), ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"]))

    windows = stored(suspects.mapInArrow(list_windows, f"{key}, start int, high long, low int"))
    # Stored, so that the join deals it out anew and Spark can split a passage that very many documents share.
    nodes = stored(windows.groupBy("high", "low").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last"))
    repeats = (
        windows.join(nodes, ["high", "low"]).where("first < doc_id")
        .groupBy("doc_id", "text_key").agg(F.collect_list("start").alias("repeats"))
    )
    cuts = suspects.drop("shared").join(repeats, ["doc_id", "text_key"]).mapInArrow(cut, f"{key}, n_removed long, kept_sha256 string, {runs}")
    nothing, everything = F.array().cast("array<struct<first: bigint, length: bigint>>"), F.array(F.struct(F.lit(0).cast("long").alias("first"), F.col("n_words").alias("length")))
    return texts.join(cuts, ["doc_id", "text_key"], "left").select(
        "doc_id",
        "n_words",
        F.when(F.col("copy"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copy"), hashlib.sha256(b"").hexdigest()).otherwise(F.coalesce("kept_sha256", "whole_sha256")).alias("kept_sha256"),
        F.when(F.col("copy"), everything).otherwise(F.coalesce("removed", nothing)).alias("removed"),
    )
