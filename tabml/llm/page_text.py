"""Main text of web pages, extracted with wrappers inferred from each site's pages.

All pages of a host are aligned into one wrapper (see :mod:`tabml.llm.page_wrappers`). Its text slots are
then judged by where they stand and by how much text and how many links they hold over
all the host's pages. The slots of the article are kept; menus, page headers and footers, sidebars, notices,
adverts, forms and reader comments are not.

Pages with the same structure are aligned once. Their structures are aligned in sorted streams, first
within partitions and then per host, so a task holds one wrapper at a time however many pages a host
has.

A null or empty page has an empty text. Pages without a host in their URL are one site. Repeated rows get equal results.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabml.llm.page_wrappers import fold, locate, merge, parse, slots
from tabml.sources.tables import work_path, write_and_reread

#: Elements, and names in class, id or role, of page parts around the main text.
ASIDE_TAGS = frozenset("aside dialog footer form head menu nav".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus "
    "footer login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion recommended "
    "related reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
MAIN_NAMES = frozenset("article articlebody main".split())
_BLOCK = T.StructType().add("slot", T.IntegerType()).add("text", T.StringType()).add("linked", T.IntegerType())
_PAGE = T.StructType().add("structure", T.StringType()).add("blocks", T.ArrayType(_BLOCK))


def _page_parts(paths: dict[int, tuple[str, ...]], letters: dict[int, int]) -> dict[int, tuple[int, bool]]:
    """For each slot, in how many page parts beside the article it stands, and whether an element marked as the article holds it.

    Names like ``right-sidebar`` on the body, or on an element that has the page's title and most of its text, tell how the page
    is laid out. So does a form around the page. These are no such parts.
    """
    held: dict[tuple[str, ...], int] = defaultdict(int)
    titled = set()
    for number, path in paths.items():
        title = next((i for i, label in enumerate(path) if label.split(".")[0] == "h1"), 0)
        titled.update(path[:i] for i in range(1, title + 1))
        for i in range(1, len(path) + 1):
            held[path[:i]] += letters[number]
    total, found = sum(letters[number] for number in paths), {}
    for number, path in paths.items():
        asides, in_main = 0, False
        for i, label in enumerate(path, 1):
            tag, *names = label.split(".")
            in_main = in_main or tag in MAIN_NAMES or not MAIN_NAMES.isdisjoint(names)
            aside = tag in ASIDE_TAGS or not ASIDE_NAMES.isdisjoint(names) or not in_main and (tag == "header" or "header" in names)
            asides += aside and tag != "body" and not (path[:i] in titled and held[path[:i]] * 2 >= total)
        found[number] = asides, in_main
    return found


def main_slots(wrapper: list, letters: dict[int, int], linked: dict[int, int], fixed: frozenset[int] = frozenset()) -> list[int]:
    """Numbers of the slots that hold the main text, given each slot's characters and those inside links.

    If the site marks its article, these are the slots in it. Otherwise they are those under the
    element with most text, where a slot counts fully for its parent and half for the element above. Slots in ``fixed``
    have the same text on all pages, so they don't count there.
    """
    paths = {number: path for number, path in enumerate(slots(wrapper)) if letters.get(number)}
    parts = _page_parts(paths, letters)
    marked = [number for number, (asides, main) in parts.items() if main and not asides]
    if marked:
        return marked
    plain = {n: path for n, path in paths.items() if linked.get(n, 0) * 2 < letters[n]}
    # An article inside an element named like a page part: the fewest such names around it tell it from the parts beside it.
    least = min((parts[n][0] for n in plain if parts[n][1]), default=0)
    inner = [number for number, (asides, main) in parts.items() if main and asides == least]
    plain = {n: path for n, path in plain.items() if not parts[n][0]}
    if least and sum(letters[n] for n in inner) > sum(letters[n] for n in plain):
        return inner
    counted = {n: path for n, path in plain.items() if n not in fixed} or plain
    weight: dict[tuple[str, ...], float] = defaultdict(float)
    for number, path in counted.items():
        weight[path] += letters[number]
        weight[path[:-1]] += letters[number] / 2
        weight[path[:-2]] += letters[number] / 4
    if not weight:
        return []
    best = max(weight, key=lambda path: (weight[path], len(path)))
    # Text directly in a paragraph or cell belongs with its siblings.
    if len(best) > 1 and best[-1].split(".")[0] in ("p", "li", "td", "dd", "blockquote", "pre"):
        best = best[:-1]
    return [number for number, path in plain.items() if path[: len(best)] == best]


def _align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One wrapper per run of rows with the same host."""
    host, wrapper = None, None
    for frame in frames:
        done = []
        for row in frame.itertuples(index=False):
            tree = json.loads(row.wrapper)
            if row.host != host:
                if wrapper is not None:
                    done.append((host, json.dumps(wrapper)))
                host, wrapper = row.host, tree
            else:
                wrapper = merge(wrapper, tree)
        yield pd.DataFrame(done, columns=["host", "wrapper"])
    if wrapper is not None:
        yield pd.DataFrame([(host, json.dumps(wrapper))], columns=["host", "wrapper"])


@F.pandas_udf(_PAGE)
def _parsed(pages: pd.Series) -> pd.DataFrame:
    """A page's own wrapper, and its text blocks with their slots in it."""
    rows = []
    for html in pages:
        tree, blocks = parse(html or "")
        own = fold(tree)
        places = locate(own, tree)
        rows.append((json.dumps(own), [{"slot": s, "text": t, "linked": n} for s, (t, n) in zip(places, blocks, strict=True)]))
    return pd.DataFrame(rows, columns=["structure", "blocks"])


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _places(wrappers: pd.Series, structures: pd.Series) -> pd.Series:
    """For each slot of a page structure, its slot in the host's wrapper."""
    return pd.Series([locate(json.loads(w), json.loads(s)) for w, s in zip(wrappers, structures, strict=True)], dtype=object)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _chosen(wrappers: pd.Series, totals: pd.Series) -> pd.Series:
    return pd.Series(
        [
            main_slots(
                json.loads(w), {t["place"]: t["letters"] for t in s}, {t["place"]: t["linked"] for t in s}, frozenset(t["place"] for t in s if t["fixed"])
            )
            for w, s in zip(wrappers, totals, strict=True)
        ],
        dtype=object,
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each row of ``pages`` (``page_id``, ``url``, ``html``)."""
    spark = pages.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        return write_and_reread(frame, work_path(spark, "page_text", fresh=True))

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    parsed = pages.select("page_id", "url", host.alias("host"), _parsed("html").alias("page"))
    # Stored, since parsing costs most and its result is needed for the wrappers and for the texts.
    parsed = stored(parsed.select("page_id", "url", "host", F.xxhash64("page.structure").alias("key"), "page.structure", "page.blocks"))
    letters = F.transform(
        "blocks",
        lambda b: F.struct(b["slot"].alias("slot"), F.length(b["text"]).alias("letters"), b["linked"].alias("linked"), F.xxhash64(b["text"]).alias("hash")),
    )
    totals = stored(
        parsed.select("host", "key", "structure", F.explode_outer(letters).alias("block"))
        .groupBy("host", "key", "structure", "block.slot")
        .agg(
            F.sum("block.letters").alias("letters"), F.sum("block.linked").alias("linked"),
            F.min("block.hash").alias("low"), F.max("block.hash").alias("high"),
        )
    )
    structures = totals.select("host", "key", "structure").distinct()
    aligned = structures.select("host", "key", F.col("structure").alias("wrapper")).repartitionByRange("host", "key").sortWithinPartitions("host", "key")
    schema = "host string, wrapper string"
    aligned = aligned.select("host", "wrapper").mapInPandas(_align, schema)
    wrappers = stored(aligned.repartition("host").sortWithinPartitions("host", "wrapper").mapInPandas(_align, schema))

    placed = stored(structures.join(wrappers, "host").select("host", "key", _places("wrapper", "structure").alias("places")))
    sums = (
        totals.where("slot >= 0").join(placed, ["host", "key"]).withColumn("place", F.get("places", "slot"))
        .groupBy("host", "place")
        .agg(F.sum("letters").alias("letters"), F.sum("linked").alias("linked"), (F.min("low") == F.max("high")).alias("fixed"))
        .groupBy("host").agg(F.collect_list(F.struct("place", "letters", "linked", "fixed")).alias("totals"))
    )
    chosen = wrappers.join(sums, "host").select("host", _chosen("wrapper", "totals").alias("chosen"))
    kept = stored(placed.join(chosen, "host").select("host", "key", F.transform("places", lambda p: F.array_contains("chosen", p)).alias("kept")))

    main = F.filter("blocks", lambda b: F.coalesce(F.get("kept", b["slot"]), F.lit(False)))
    text = F.coalesce(F.array_join(F.transform(main, lambda b: b["text"]), " "), F.lit(""))
    return (
        parsed.drop("structure").join(kept, ["host", "key"], "left").select("page_id", "url", text.alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )
