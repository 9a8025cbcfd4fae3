"""Balanced label propagation: spread documents over shards of equal row counts, keeping equal texts together.

Documents with equal texts are linked. Every document starts in a shard given by a hash
of its id, and each shard has a fixed share of all rows. Groups of linked documents then settle as a whole:

1. The largest ones, each a sixteenth of a shard or more, are placed first, by best fit.
2. In each round every other group asks for the shard that holds most of its members and has room for all of
   them. Only settled groups take up room, so full shards exchange members freely.
3. The last few groups are placed by best fit again. A group is split only if no shard has room for it, and fills the
   shards it is split over, so fewer groups are split than there are shards, besides those larger than a shard.

Unlinked documents fill up what is left; they move only out of shards that are above their share.

Votes are counted per group and shard before anything is joined, so a text shared by a
third of all rows is eight rows of votes. A null text has no bytes and no links; empty texts
are linked to each other. Repeated rows are rows of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.llm.numbering import running_total
from tabml.sources.tables import work_path, write_and_reread


def linked_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32`` and ``link``, the key of texts that occur on several rows."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.sha2("text", 256).alias("key"),
    )
    rows = write_and_reread(rows, work_path(docs.sparkSession, "sharding", fresh=True))
    repeated = rows.where("key is not null").groupBy("key").count().where("count > 1").select("key", F.col("key").alias("link"))
    # Stored before it is joined, so that Spark can split the rows of a very common text.
    repeated = write_and_reread(repeated, work_path(docs.sparkSession, "sharding", fresh=True))
    return rows.join(repeated, "key", "left").drop("key")


def _blocks(column: str, count: int, block_rows: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(max(1, count // block_rows)))


def best_fit(groups: list[tuple[str, int]], room: list[int]) -> list[tuple[str, int, int, int]]:
    """Place groups, given by link and size, and take their places from ``room``.

    Returns link, shard, and the first (from 0) and last number (exclusive) of the members that go there.
    """
    placed = []
    for link, total in sorted(groups, key=lambda group: (-group[1], group[0])):
        done = 0
        while done < total:
            fitting = [s for s in range(len(room)) if room[s] >= total - done]
            shard = min(fitting, key=lambda s: room[s]) if fitting else max(range(len(room)), key=lambda s: room[s])
            taken = min(total - done, room[shard])
            placed.append((link, shard, done, done + taken))
            room[shard] -= taken
            done += taken
    return placed


def propagate(groups: DataFrame, room: list[int], number: int, blocks: Column) -> DataFrame:
    """One round: add ``shard``, the one that each of ``groups`` asks for, and ``settled``, whether it gets there."""
    rooms = F.array(*[F.lit(r) for r in room])
    # If the shards of all members are full, any shard will do, more often one with much room.
    free = F.pmod(F.xxhash64("link", F.lit(number)), F.lit(max(1, sum(room))))
    other = F.lit(len(room) - 1)
    for s in reversed(range(len(room) - 1)):
        other = F.when(free < sum(room[: s + 1]), s).otherwise(other)
    best = F.array_max(F.filter("votes", lambda vote: rooms[-vote["shard"]] >= F.col("total")))
    wishes = groups.withColumn("shard", F.coalesce(-best["shard"], other))
    # Large groups first, so that small ones fill the gaps.
    sizes = (F.lit(63) - F.floor(F.log2("total"))) * (1 << 40)
    wishes = running_total(wishes, "shard", sizes + blocks, [F.desc("total"), "link"], F.col("total"), "arrived")
    return wishes.withColumn("settled", F.col("arrived") <= rooms[F.col("shard")]).drop("arrived")


def settle(rows: DataFrame, share: list[int], count: int, block_rows: int) -> DataFrame:
    """Linked documents of ``rows`` with the shards in which their groups settle."""
    spark = rows.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        return write_and_reread(frame, work_path(spark, "sharding", fresh=True))

    linked, room = rows.where("link is not null"), list(share)
    # Only the shards of one group meet here, eight at most for eight shards.
    votes = linked.groupBy("link", "shard").agg(F.count("*").alias("members"))
    vote = F.struct("members", (-F.col("shard")).alias("shard"))
    groups = stored(votes.groupBy("link").agg(F.sum("members").alias("total"), F.collect_list(vote).alias("votes")))
    large = F.col("total") * (16 * len(share)) >= count
    placed = best_fit([(g.link, g.total) for g in groups.where(large).select("link", "total").collect()], room)
    groups, settled, number = groups.where(~large), [], 0
    while number == 0 or groups.count() > max(block_rows, len(share)):
        wishes = stored(propagate(groups, room, number, _blocks("link", count, block_rows)))
        for shard, taken in wishes.where("settled").groupBy("shard").agg(F.sum("total")).collect():
            room[shard] -= taken
        settled.append(wishes.where("settled").select("link", F.col("shard").alias("target")))
        groups, number = wishes.where("not settled").select("link", "total", "votes"), number + 1
    placed += best_fit([(g.link, g.total) for g in groups.select("link", "total").collect()], room)

    split = sorted({link for link, _, first, _ in placed if first})
    whole = spark.createDataFrame([(link, shard) for link, shard, _, _ in placed if link not in split], "link string, target int")
    for part in settled:
        whole = whole.union(part)
    together = linked.where(~F.col("link").isin(split)).join(stored(whole), "link").withColumn("shard", F.col("target"))
    parts = spark.createDataFrame([part for part in placed if part[0] in split], "link string, target int, first long, last long")
    members = running_total(linked.where(F.col("link").isin(split)), "link", _blocks("doc_id", count, block_rows), ["doc_id"], F.lit(1), "member")
    apart = members.join(F.broadcast(parts), "link").where("member > first and member <= last").withColumn("shard", F.col("target"))
    return together.select(*rows.columns).union(apart.select(*rows.columns))


def fill_up(rows: DataFrame, share: list[int], count: int, block_rows: int) -> DataFrame:
    """Move unlinked documents from shards above their share to those below, so that each shard has its share."""
    shards, held = len(share), dict(rows.groupBy("shard").count().collect())
    leaving = [max(0, held.get(s, 0) - share[s]) for s in range(shards)]
    if not sum(leaving):
        return rows
    # The leaving documents, numbered from 1 through all shards, fill the free places shard by shard.
    first, bounds, total = [sum(leaving[:s]) for s in range(shards)], [], 0
    for s in range(shards):
        total += max(0, share[s] - held.get(s, 0))
        bounds.append(total)
    placed = running_total(rows.where("link is null"), "shard", _blocks("doc_id", count, block_rows), ["doc_id"], F.lit(1), "place")

    def at(values: list[int]) -> Column:
        return F.array(*[F.lit(v) for v in values])[F.col("shard")]

    number = F.col("place") + at(first)
    target = F.lit(shards - 1)
    for s in reversed(range(shards - 1)):
        target = F.when(number <= bounds[s], s).otherwise(target)
    placed = placed.withColumn("shard", F.when(F.col("place") <= at(leaving), target).otherwise(F.col("shard")))
    return placed.select(*rows.columns).union(rows.where("link is not null"))


def shard_documents(docs: DataFrame, shards: int = 8, block_rows: int = 10_000) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``link``, ``shard`` (from 0) and ``slot``, the place in the shard (from 0).

    ``docs`` needs ``doc_id`` and ``text``. Shards have equal row counts, give or take one.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        return write_and_reread(frame, work_path(spark, "sharding", fresh=True))

    rows = stored(linked_documents(docs).withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")))
    count = rows.count()
    share = [count // shards + (s < count % shards) for s in range(shards)]
    rows = stored(rows.where("link is null").union(settle(rows, share, count, block_rows)))
    rows = stored(fill_up(rows, share, count, block_rows))
    slots = running_total(rows, "shard", _blocks("doc_id", count, block_rows), ["doc_id"], F.lit(1), "slot")
    return slots.withColumn("slot", (F.col("slot") - 1).cast("long"))
