"""Find benchmark passages in documents by winnowing.

Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case. A
benchmark item is a set of windows of ``window_words`` words, or one shorter window if it has
fewer. Of the word k-grams inside a window, the one with the smallest hash is its
fingerprint. Keeping the smallest hash of every window of a document thus guarantees that
a document and an item sharing a window share a fingerprint.

Documents and items join on fingerprints. The hits are then extended: in each document
found this way, every window is compared with the items' windows word for word.

A null text has no words. Repeated rows get equal results. Items without words are
ignored. Items may overlap; a document word is counted once however many windows cover it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.sources.tables import work_path, write_and_reread

_WORD_CHARACTERS = "0123456789abcdefghijklmnopqrstuvwxyz"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SEPARATORS = "".join(chr(c) for c in range(128) if chr(c) not in _WORD_CHARACTERS + _CAPITALS)


def words(text: str) -> Column:
    """The words of column ``text``; an empty array for null."""
    plain = F.trim(F.translate(F.col(text), _CAPITALS + _SEPARATORS, _CAPITALS.lower() + " " * len(_SEPARATORS)))
    return F.when(plain != "", F.split(plain, " +")).otherwise(F.array().cast("array<string>"))


def _positions(count: Column, size: int) -> Column:
    """Starts (from 0) of the runs of ``size`` among ``count`` entries."""
    return F.when(count >= size, F.sequence(F.lit(0), (count - size).cast("int"))).otherwise(F.array().cast("array<int>"))


def with_fingerprints(frame: DataFrame, window: int) -> DataFrame:
    """Replace ``prints`` by itself and the distinct window fingerprints of ``words`` for windows of ``window`` words.

    Needs ``words`` and ``word_hashes``. The k-grams have half the window's words.
    """
    gram = (window + 1) // 2
    grams = window - gram + 1
    hashes, found = F.col("word_hashes"), F.col("grams")
    frame = frame.withColumn(
        "grams",
        F.transform(_positions(F.size("words"), gram), lambda i: F.xxhash64(F.lit(window), *[F.get(hashes, i + j) for j in range(gram)])),
    )
    least = (lambda i: F.least(*[F.get(found, i + j) for j in range(grams)])) if grams > 1 else (lambda i: F.get(found, i))
    return frame.withColumn(
        "prints", F.array_union("prints", F.transform(_positions(F.size("grams"), grams), least))
    ).drop("grams")


def fingerprinted(frame: DataFrame, windows: list[int]) -> DataFrame:
    """Add ``words`` and ``prints``, the fingerprints for every window length of ``windows``."""
    frame = frame.withColumn("words", words("text"))
    frame = frame.withColumn("word_hashes", F.transform("words", lambda w: F.xxhash64(w)))
    frame = frame.withColumn("prints", F.array().cast("array<bigint>"))
    for window in windows:
        frame = with_fingerprints(frame, window)
    return frame.drop("word_hashes")


def _small(frame: DataFrame, most_rows: int) -> DataFrame:
    """``frame``, to be broadcast if it has at most ``most_rows`` rows."""
    return F.broadcast(frame) if frame.count() <= most_rows else frame


def _phrases(frame: DataFrame, window: int) -> DataFrame:
    """Explode ``words`` into its windows: ``start`` and ``phrase``."""
    words_column = F.col("words")
    phrases = F.transform(
        _positions(F.size("words"), window), lambda i: F.array_join(F.slice(words_column, i + 1, window), " ")
    )
    return frame.select(*[c for c in frame.columns if c != "words"], F.posexplode(phrases).alias("start", "phrase"))


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, broadcast_rows: int = 100_000) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_key`` (a hash of the text), ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words inside any occurrence of an item's window, ``items`` lists the
    distinct ids of the items found. ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``. Item fingerprints and windows are broadcast up to ``broadcast_rows`` rows and
    shuffled beyond.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        return write_and_reread(frame, work_path(spark, "decontamination", fresh=True))

    items = stored(
        benchmark.select("item_id", words("text").alias("words"), "text")
        .where("size(words) > 0")
        .withColumn("window", F.least(F.size("words"), F.lit(window_words)))
    )
    windows = sorted(r[0] for r in items.select("window").distinct().collect())
    documents = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    if not windows:
        empty = F.array().cast(f"array<{items.schema['item_id'].dataType.simpleString()}>")
        return documents.select(
            "doc_id", "text_key", F.size(words("text")).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"), empty.alias("items")
        )

    prints, phrases = [], []
    for window in windows:
        own = items.where(F.col("window") == window)
        prints.append(fingerprinted(own.select("text"), [window]).select("prints"))
        phrases.append(_phrases(own.select("item_id", "window", "words"), window).drop("start"))
    for more in prints[1:]:
        prints[0] = prints[0].unionByName(more)
    for more in phrases[1:]:
        phrases[0] = phrases[0].unionByName(more)
    # Stored as arrays first: a filter inferred for the explode would else compute them once per entry.
    item_prints = stored(prints[0]).select(F.explode("prints").alias("print")).distinct()
    item_phrases = stored(phrases[0].distinct())

    marked = stored(
        fingerprinted(documents, windows).select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"), "prints")
    )
    suspects = stored(
        marked.select("doc_id", "text_key", F.explode("prints").alias("print"))
        .join(_small(item_prints, broadcast_rows), "print", "left_semi")
        .select("doc_id", "text_key")
        .distinct()
    )
    texts = documents.join(suspects, ["doc_id", "text_key"], "left_semi").select("doc_id", "text_key", words("text").alias("words"))
    known = _small(item_phrases, broadcast_rows)
    found = None
    for window in windows:
        part = _phrases(texts, window).join(known.where(F.col("window") == window), "phrase").drop("phrase")
        found = part if found is None else found.unionByName(part)

    # Spans of a document in order; each adds the words beyond those already covered.
    spans = F.array_sort(F.collect_set(F.struct("start", "window")))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda seen, span: F.struct(
            F.greatest(seen["end"], span["start"] + span["window"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), span["start"] + span["window"] - F.greatest(seen["end"], span["start"]))).alias("n"),
        ),
    )
    hits = (
        found.groupBy("doc_id", "text_key")
        .agg(spans.alias("spans"), F.collect_set("item_id").alias("items"))
        .select("doc_id", "text_key", covered["n"].cast("long").alias("n_hit"), "items")
    )
    return marked.drop("prints").join(hits, ["doc_id", "text_key"], "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items"),
    )
