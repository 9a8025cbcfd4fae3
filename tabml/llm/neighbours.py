"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

A hash table rotates unit vectors pseudo-randomly (three rounds of random signs and a fast
Hadamard transform) and puts each into the bucket of its nearest signed axis. Queries look into
the buckets of their nearest few axes in every table. What they find there is ranked by the exact
cosine of the original vectors in double precision.

Buckets are cut into blocks of bounded size, and a task compares one block of vectors with one
block of queries and keeps each query's best. A bucket that holds a third of all vectors is thus many
tasks, and no pair of rows is written but the best ones. Queries that find fewer than ``k``
vectors are compared with every bucket of a table, hence with all vectors.

Null, zero, and non-finite vectors, and those with null components, take no part. Equal scores are
ordered by the smaller id. Of repeated rows with the same id, one is kept. All vectors need the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.sources.tables import work_path, write_and_reread


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-random rotation number ``table`` of the rows, padded to a power of two."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors
    for flip in signs:
        turned *= flip
        width = 1
        while width < size:
            halves = turned.reshape(len(vectors), -1, 2, width)
            turned = np.stack((halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]), 2).reshape(len(vectors), size)
            width *= 2
        turned /= np.sqrt(size)
    return turned


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` signed axes nearest to each row after the table's rotation, nearest first."""
    turned = rotate(vectors, table)
    return np.argsort(-np.concatenate((turned, -turned), axis=1), axis=1, kind="stable")[:, :count]


def _lower_bounds(scores: np.ndarray, k: int) -> np.ndarray:
    """For each row a value that its ``k``-th best score reaches: the ``k``-th best of the maxima of 32 scores each."""
    width = scores.shape[1] // 32
    best = scores[:, :width].copy()
    for start in range(width, 32 * width, max(1, width)):
        np.maximum(best, scores[:, start : start + width], out=best)
    best = np.concatenate((best, scores[:, 32 * width :]), 1)
    return np.partition(best, -k, 1)[:, -k] if best.shape[1] > k else np.full(len(scores), -np.inf)


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` best of ``vectors``, itself left out, by exact cosine and then id."""
    # Powers of two change no digit of a cosine, and keep the squares of very large or small components in range.
    vectors, queries = (np.ldexp(side, -np.frexp(np.abs(side).max(1, keepdims=True))[1]) for side in (vectors, queries))
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    lengths, query_lengths = np.sqrt((vectors * vectors).sum(1)), np.sqrt((queries * queries).sum(1))
    units, query_units = ((side / length[:, None]).astype("f4") for side, length in ((vectors, lengths), (queries, query_lengths)))
    own = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
    # Twice the most that rounding can move a product of single-precision unit vectors.
    margin = np.float32((vectors.shape[1] + 4) * 2.0**-22)
    found = []
    step = max(1, (1 << 23) // len(ids))
    for start in range(0, len(queries), step):
        part = slice(start, start + step)
        rough = query_units[part] @ units.T
        itself = np.flatnonzero(ids[own[part]] == query_ids[part])
        rough[itself, own[part][itself]] = -np.inf
        row, column = np.nonzero((rough >= (_lower_bounds(rough, k) - margin)[:, None]) & (rough > -np.inf))
        row += start
        exact = (vectors[column] * queries[row]).sum(1) / (lengths[column] * query_lengths[row])
        order = np.lexsort((ids[column], -exact, row))
        row, column, exact = row[order], column[order], exact[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append(pd.DataFrame({"query_id": query_ids[row[best]], "vec_id": ids[column[best]], "score": exact[best]}))
    return pd.concat(found)


def _usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def _search(vectors: DataFrame, queries: DataFrame, k: int, tables: int, probes: int | None, block: int) -> DataFrame:
    """Best ``k`` per query and block over ``tables`` hash tables; ``probes`` None looks into every bucket."""
    kind = vectors.schema["vector"].dataType.elementType.simpleString()
    packed = "<f4" if kind == "float" else "<f8"

    def hashed(asking: bool):
        def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if not len(frame):
                    continue
                values = np.stack(frame["vector"].to_numpy()).astype(packed)
                unit = values.astype(float)
                unit /= np.abs(unit).max(1, keepdims=True)
                unit /= np.sqrt((unit * unit).sum(1, keepdims=True))
                tried = (probes or 4 * values.shape[1]) if asking else 1
                axes = np.concatenate([table * 4 * values.shape[1] + nearest_axes(unit, table, tried) for table in range(tables)], axis=1)
                yield pd.DataFrame({"id": frame["id"].to_numpy(), "data": [row.tobytes() for row in values], "buckets": list(axes)})

        return deal

    def stored(frame: DataFrame) -> DataFrame:
        """The table with each vector once, read as one row for each of its buckets."""
        kept = write_and_reread(frame, work_path(vectors.sparkSession, "neighbours", fresh=True))
        return kept.select(F.explode("buckets").alias("bucket"), "id", "data")

    sides = [stored(side.mapInPandas(hashed(asking), "id long, data binary, buckets array<long>")) for side, asking in ((vectors, False), (queries, True))]
    counts = [side.groupBy("bucket").agg(F.ceil(F.count("*") / block).cast("int").alias(name)) for side, name in zip(sides, ("blocks", "query_blocks"), strict=True)]
    sizes = counts[0].join(counts[1], "bucket")

    def dealt(side: DataFrame, own: str, others: str) -> DataFrame:
        """Put each row into one block of its own side and repeat it for every block of the other side."""
        place = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own)
        return side.join(F.broadcast(sizes), "bucket").select("bucket", "id", "data", place, F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(others))

    keys = ["bucket", "blocks", "query_blocks"]

    def compare(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(vectors):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        # Of equal vectors only those with the smallest ids can be among the best; one of them may be the query itself.
        vectors = vectors.sort_values("id").groupby("data").head(k + 1)
        a, b = (np.frombuffer(b"".join(side["data"]), packed).reshape(len(side), -1).astype(float) for side in (queries, vectors))
        return best_matches(queries["id"].to_numpy(), a, vectors["id"].to_numpy(), b, k)

    asked, offered = dealt(sides[1], "query_blocks", "blocks"), dealt(sides[0], "blocks", "query_blocks")
    return asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of each query, whichever tables and blocks found them."""
    best = F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("less"), "vec_id")))
    # A query's set is small: k rows at most from each of its blocks.
    rows = found.groupBy("query_id").agg(F.slice(best, 1, k).alias("best")).select("query_id", F.posexplode("best").alias("rank", "hit"))
    return rows.select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.less")).alias("score"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, tables: int = 1, probes: int = 112, block: int = 32768) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` vectors nearest to each query.

    Both tables need ``id`` and ``vector``. A vector with the query's id is not a candidate. Recall grows with ``tables`` and
    ``probes``. Each vector is sent to one bucket of every table, so one table with many probes moves the least data: with 112 of
    128 buckets it finds 99 in 100 neighbours even of random 64-component vectors.
    """
    spark = vectors.sparkSession
    vectors, queries = (
        write_and_reread(side.select(F.col("id").cast("long"), "vector").where("id is not null").where(_usable("vector")).dropDuplicates(["id"]), work_path(spark, "neighbours", fresh=True))
        for side in (vectors, queries)
    )
    found = _ranked(_search(vectors, queries, k, tables, probes, block), k)
    found = write_and_reread(found, work_path(spark, "neighbours", fresh=True))
    full = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = queries.join(full, queries["id"] == full["query_id"], "left_anti")
    if short.isEmpty():
        return found
    rest = _ranked(_search(vectors, short, k, 1, None, block), k)
    return found.join(full, "query_id", "left_semi").unionByName(rest)
