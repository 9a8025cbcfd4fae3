"""Remove runs of lines that repeat across documents.

A chunk is ``least_lines`` consecutive non-blank lines, and one starts at every line. Chunks therefore depend on nothing
but their own lines, and every repeated run of at least ``least_lines`` lines consists of whole chunks, wherever
it stands. Chunks that occur more than once in the corpus are compared byte for byte. The first
occurrence (smallest ``doc_id``, then earliest in the text) stays, and the lines of all others are removed; as
chunks overlap, these lines reach from one end of a repeated run to the other.

Chunks with fewer than ``least_characters`` characters, blanks aside, are no repeats; with 20, code keeps its closing braces and
tables their rules. Between the lines of a longer repeat they go with their neighbours.

The texts are shuffled once, into a table bucketed by document; what is found out about them is then brought to where they
lie. Chunks are found and compared by hash first; only the bytes of chunks whose hash repeats are moved, and
equal ones are aggregated before the shuffle, however often they occur. Blank lines do not count as lines, so
runs of blank lines never repeat by themselves; those between the lines of a chunk belong to it.

Null texts stay null and texts without repeats stay as they are, down to the byte, as do rows without a ``doc_id``. A document
that repeats from end to end becomes an empty text; no row is dropped. Long texts are worked on whole, one at a time, and an empty table stays empty. Of rows that repeat a ``doc_id``, equal ones get equal results.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.sources.tables import work_path, write_and_reread

#: Text per bucket, of which a task reads one, as long as Spark allows that many buckets.
BUCKET_BYTES = 24 * 2**20
#: Documents whose chunks a task lists at once.
LISTED_ROWS = 1000


def line_spans(text: str) -> list[tuple[int, int]]:
    """Start and end, in characters, of the non-blank lines, without their line ends."""
    found, at = [], 0
    for line in text.split("\n"):
        if line and not line.isspace():
            found.append((at, at + len(line)))
        at += len(line) + 1
    return found


def _slices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for at in range(0, len(frame), LISTED_ROWS):
            yield frame.iloc[at : at + LISTED_ROWS]


def _bucketed(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``texts``, stored in buckets of ``keys`` of about ``BUCKET_BYTES``, so that joins on these leave them where they are."""
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    buckets = min(most, max(spark.sparkContext.defaultParallelism, -(-size // BUCKET_BYTES)))
    name = f"tabml_line_chunks_{uuid.uuid4().hex}"
    writer = texts.repartition(buckets, *keys).write.format("parquet").option("path", work_path(spark, "line_chunks", fresh=True))
    writer.bucketBy(buckets, *keys).saveAsTable(name)
    stored = spark.table(name)
    # Only the name goes: the files of a table with a path of its own stay.
    spark.sql(f"DROP TABLE {name}")
    return stored


def remove_repeated_chunks(docs: DataFrame, least_lines: int = 2, least_characters: int = 1) -> DataFrame:
    """``docs`` with repeated runs of ``least_lines`` or more lines cut out of ``text``, and ``removed_chunks``, how many runs were.

    Needs ``doc_id`` and ``text``; other columns are kept, and ``removed_chunks`` is replaced if present.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        return write_and_reread(frame, work_path(spark, "line_chunks", fresh=True))

    def chunks(text: str) -> Iterator[tuple[int, bytes]]:
        lines = line_spans(text)
        for number, ((start, _), (_, end)) in enumerate(zip(lines, lines[least_lines - 1 :])):
            chunk = text[start:end]
            if len(chunk) >= least_characters and len("".join(chunk.split())) >= least_characters:
                yield number, chunk.encode("utf-8", "surrogatepass")

    def list_hashes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from xxhash import xxh3_128_digest

        for frame in _slices(frames):
            rows = [
                (doc_id, key, number, xxh3_128_digest(chunk))
                for doc_id, key, text in frame.itertuples(index=False)
                for number, chunk in chunks(text)
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "text_key", "number", "hash"])

    def list_bytes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _slices(frames):
            rows = []
            for doc_id, key, text, numbers in frame.itertuples(index=False):
                wanted = set(numbers)
                rows += [(doc_id, key, number, chunk) for number, chunk in chunks(text) if number in wanted]
            yield pd.DataFrame(rows, columns=["doc_id", "text_key", "number", "chunk"])

    @F.pandas_udf("string")
    def cut(texts: pd.Series, lines: pd.Series) -> pd.Series:
        return pd.Series([_without(text, gone) for text, gone in zip(texts, lines, strict=True)], dtype=object)

    keys = ["doc_id", "text_key"]
    key = "doc_id long, text_key long, number int"
    kept = [c for c in docs.columns if c != "removed_chunks"]
    # The other columns travel in one of their own, so their names can't clash with those used here.
    others = F.struct(*[c for c in kept if c != "text"]).alias("others")
    keyed = _bucketed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text", others), keys)
    texts = keyed.select("doc_id", "text_key", "text").where("text is not null and doc_id is not null")
    hashes = stored(texts.mapInPandas(list_hashes, f"{key}, hash binary"))
    place = F.struct("doc_id", "number", "text_key")
    repeated = hashes.groupBy("hash").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a < b").select("hash")
    suspects = stored(hashes.join(stored(repeated), "hash").groupBy(*keys).agg(F.collect_set("number").alias("numbers")))
    # Equal bytes, not equal hashes, decide what repeats.
    candidates = stored(texts.join(suspects.hint("shuffle_hash"), keys).mapInPandas(list_bytes, f"{key}, chunk binary"))
    # Stored before it is joined, so that Spark can split the rows of a very common chunk.
    first = stored(candidates.groupBy("chunk").agg(F.min(place).alias("first")))
    repeats = candidates.join(first, "chunk").where(F.col("first") < place)
    # A chunk that overlaps its own first occurrence leaves the lines of that one in place.
    same_text = (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.text_key") == F.col("text_key"))
    start = F.when(same_text, F.greatest("number", F.col("first.number") + least_lines)).otherwise(F.col("number"))
    lines = repeats.select(*keys, F.explode(F.sequence(start, F.col("number") + (least_lines - 1))).alias("line"))
    removals = lines.groupBy(*keys).agg(F.array_sort(F.collect_set("line")).alias("_lines"))
    starts_run = F.filter("_lines", lambda line, i: (i == 0) | (F.get("_lines", i - 1) < line - 1))
    joined = keyed.join(stored(removals.withColumn("_runs", F.size(starts_run))).hint("shuffle_hash"), keys, "left")
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(cut("text", "_lines")).alias("text")
    return joined.select(*[text if c == "text" else F.col("others")[c].alias(c) for c in kept], F.coalesce("_runs", F.lit(0)).alias("removed_chunks"))


def _without(text: str | None, lines: np.ndarray | None) -> str | None:
    """``text`` without the non-blank lines of these numbers, in order, and without the blank ones between them."""
    if text is None or lines is None:
        return text
    spans, kept, at, last = line_spans(text), [], 0, -2
    for line in lines:
        start, end = spans[line]
        if line != last + 1:
            kept.append(text[at:start])
        at, last = end + 1, line
    left = "".join([*kept, text[at:]])
    return left if len(lines) < len(spans) else ""
