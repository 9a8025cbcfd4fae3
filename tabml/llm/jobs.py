"""The training-data operators applied to the tables of a data folder.

Each job is a function ``(spark, data_dir) -> DataFrame`` over a whole table: ``documents``
(``doc_id``, ``text``, ``lang``), ``pages``, ``benchmark`` or ``embeddings``. The jobs that use token ids need the
tokenizer's folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm import (
    balanced_packing,
    decontamination,
    language,
    line_chunks,
    manifest,
    neighbours,
    packing,
    page_text,
    repeated_passages,
    sharding,
    simhash,
    token_alignment,
    token_store,
)
from tabml.sources.tables import read_table, work_path


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page, without menus, adverts and other page parts."""
    return page_text.extract_main_text(read_table(spark, data_dir, "pages"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with runs of lines removed that an earlier document has."""
    return line_chunks.remove_repeated_chunks(read_table(spark, data_dir, "documents"), least_characters=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from a model that never saw the held-out quarter of them."""
    number = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8"))
    documents = read_table(spark, data_dir, "documents").withColumn("held_out", number % 4 == 2)
    model = language.fit(documents.where("not held_out"))
    return language.identify(documents.select("doc_id", "held_out", "text"), model).drop("text")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of 4096."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), capacity=4096)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat a 50-word passage of an earlier one, and a hash of the rest."""
    return repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"), window=50)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain ten-word passages of benchmark items, and how much of them."""
    found = decontamination.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "items",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to binary shards and read each back through the store's index."""
    documents = read_table(spark, data_dir, "documents")
    folder = work_path(spark, "token_store", fresh=True)
    token_store.write_store(documents, folder)
    return token_store.read_ids(token_store.look_up(documents, folder), folder)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts, with equal texts together."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return neighbours.nearest(vectors, vectors.where("id % 50 = 0"), k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by at most four differing bits."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def balanced_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in full sequences of 4096 with balanced attention costs."""
    return balanced_packing.pack_balanced(read_table(spark, data_dir, "documents"), capacity=4096, end_id=2)


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' Merkle manifest, and whether it tells apart rows that were changed since.

    A third of the documents is checked with the capital letters A to Z of its text made small; these must fail, unless there are none.
    """
    documents = read_table(spark, data_dir, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 0
    later = F.when(changed, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    original = manifest.record_digest(*fields, F.col("text"))
    built = manifest.build_manifest(
        documents.select(
            F.col("lang").alias("name"),
            F.col("doc_id").alias("key"),
            original.alias("digest"),
            F.when(changed & (later != F.col("text")), manifest.record_digest(*fields, later)).otherwise(original).alias("claimed"),
        )
    )
    siblings = F.array_join(F.transform("path", lambda step: step["siblings"]), "")
    checked = manifest.proofs(built).select(
        F.col("key").alias("doc_id"),
        F.col("digest").alias("leaf"),
        F.col("part_root").alias("subroot"),
        F.lit(built.root).cast("string").alias("root"),
        F.sha2(siblings, 256).alias("proof_sha256"),
        manifest.folded(F.col("claimed"), F.col("path")).alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def tokenizer_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut each document, and how common its links between the two are.

    The groups are given as their SHA-256; it is empty for documents without tokens.
    """
    aligned = token_alignment.align_documents(read_table(spark, data_dir, "documents"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")
