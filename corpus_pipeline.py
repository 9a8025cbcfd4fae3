"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and is stored before the next one starts, so a lost
executor costs at most one stage:

1. language: documents in which no language can be told are dropped; missing languages are filled in;
2. repeated lines: runs of lines that an earlier document has are cut out;
3. near duplicates: one row of each group stays, the one with the smallest ``doc_id``, or any if none has one;
4. benchmark passages: documents that contain a passage of a benchmark item are dropped;
5. packing: what is left is tokenised and packed into sequences.

All stages but the last return the columns of ``documents``. A stage begins by deleting the intermediate tables of
earlier ones, so the result of a stage must be stored before the next one is called.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm import decontamination, language, line_chunks, packing, simhash
from tabml.sources.tables import discard_work, read_table, recorded_work, work_path, write_and_reread


# Intermediate tables of the stages called so far.
_LEFT: list[str] = []

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def tidy(stage: Stage) -> Stage:
    """``stage``, with the intermediate tables of earlier stages deleted first, unless ``docs`` still reads them."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        discard_work(_LEFT, docs)
        with recorded_work() as made:
            result = stage(spark, docs, data_dir)
        _LEFT.extend(made)
        return result

    return run_stage


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a number of its own for each row; stored, so that it is the same whenever it is read."""
    return write_and_reread(docs.withColumn("_row", F.monotonically_increasing_id()), work_path(spark, "numbered", fresh=True))


@tidy
def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; if none has a language to learn from, those with a letter."""
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


@tidy
def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the runs of lines that earlier ones have; ``n_chars`` follows the text."""
    return line_chunks.remove_repeated_chunks(docs, least_characters=20).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@tidy
def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates, also where ``doc_id`` is null or repeated."""
    rows = numbered(spark, docs)
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words=4, max_distance=4)
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(*docs.columns)


@tidy
def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no ten-word passage with a benchmark item, each row judged by its own text."""
    rows = numbered(spark, docs)
    found = decontamination.contamination(rows.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    return rows.join(found.where("n_hit > 0").select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(*docs.columns)


@tidy
def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's pieces with their places in sequences of 4096 tokens."""
    return packing.pack_documents(docs, capacity=4096)


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reread(stage(spark, docs, data_dir), work_path(spark, "pipeline", name.replace(" ", "_"), fresh=True))
    return docs
