"""Each training-data operator against a plain version of itself, over small rows that include odd ones.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabml.llm import decontamination, language, line_chunks, neighbours, packing, page_text, page_wrappers, repeated_passages, sharding, simhash, token_ids, token_store
from tabml.sources.tables import recorded_work
from tabml.llm.components import components

SCHEMA = "doc_id long, text string, part string, start string, shard string"


def sentence(seed, words=30):
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    shared = sentence("shared", 70)
    long = "\n".join(sentence(f"long{i}", 12) for i in range(900))
    plain = [sentence(i, 40) for i in range(12)]
    return [None, "", "  \n\n ", "word", "Ünï çödé 漢字 !!", long, long, *plain, plain[0], plain[0] + " more", f"{plain[1]} {shared} {plain[2]}", f"{shared} tail", shared]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "p", "s", "x") for i, t in enumerate(texts)], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def ids_of(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_pieces_hold_all_ids_and_fill_sequences_without_gaps(docs, texts, tokenizer):
    rows = packing.pack_documents(docs, capacity=256).collect()
    by_sequence = {}
    for r in rows:
        ids = ids_of(tokenizer, texts[r.doc_id])[r.start : r.start + r.length]
        assert r.start == 256 * r.piece and zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        assert [o for o, _ in sorted(places)] == [0, *np.cumsum([n for _, n in sorted(places)])[:-1]]
    total = sum(len(ids_of(tokenizer, t)) for t in texts)
    assert sum(r.length for r in rows) == total
    assert len(by_sequence) <= packing.sequence_lower_bound(np.array([r.length for r in rows]), 256) + 1


def test_ids_of_words_are_those_of_the_whole_text(tokenizer):
    encode = token_ids.encoder(token_ids.tokenizer_json())
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    for text in [f"One{c}two, {c} {c}{c}three{c}" for c in spaces] + ["\x1c", "a\x1d\x1e b\u2003c\x1f"]:
        assert [*np.frombuffer(encode(text), "<u4"), 1] == ids_of(tokenizer, text)


def test_a_word_is_tokenised_once_for_all_its_spellings(tokenizer):
    words, seen = token_ids._WordIds(token_ids.tokenizer_json()), []
    tokenize = words.tokenize
    words.tokenize = lambda word: seen.append(word) or tokenize(word)
    for word in ["Größe", "größe,", "GRÖßE***", "größe", "größe's", "größe'", "größe<|endoftext|>", "größe2.", "gro\u0308ße"]:
        assert [*np.frombuffer(words[word], "<u4"), 1] == ids_of(tokenizer, word)
    assert len([word for word in seen if word.startswith("gr")]) == 1


def test_lower_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(3)
    for top in (20, 60, 100):
        for _ in range(30):
            lengths = -np.sort(-rng.integers(1, top + 1, 50))
            assert packing.sequence_lower_bound(lengths, 100) <= len(packing.best_fit_decreasing(lengths, 100)[2])
    assert packing.sequence_lower_bound(np.full(10, 51), 100) == 10


def test_exchange_brings_small_partitions_near_the_bound(spark):
    pieces = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"), (F.col("id") % 97 + 1).alias("length"), F.lit(0).cast("long").alias("ids_crc32"))
    bound = packing.sequence_lower_bound(np.arange(3000) % 97 + 1, 100)

    def sequences(partition_pieces, rounds=8):
        placed = packing.pack(pieces, 100, partition_pieces, rounds)
        assert placed.count() == 3000
        return placed.select("sequence_id").distinct().count()

    assert sequences(3000) <= bound + 2
    apart = sequences(300, rounds=1)
    assert bound < sequences(300) < apart and sequences(300) <= 1.03 * bound


def test_store_returns_what_was_written(docs, texts, tokenizer, tmp_path, capsys):
    folder = f"file://{tmp_path}/store"
    token_store.write_store(docs, folder, bucket_keys=7)
    wanted = docs.select("doc_id").union(docs.select(F.lit(10_000_000).cast("long")))
    got = {r.doc_id: r for r in token_store.read_ids(token_store.look_up(wanted, folder), folder, with_ids=True).collect()}
    start = 0
    assert len(got) == len(texts)
    for doc_id, text in enumerate(texts):
        ids = ids_of(tokenizer, text)
        row = got[doc_id]
        assert (row.start, row.n_tokens, row.ids, row.ids_crc32) == (start, len(ids), ids, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    # One key reads the folder of its bucket alone.
    one = token_store.look_up(docs.where("doc_id = 3").select("doc_id"), folder)
    one.explain("formatted")
    assert re.search(r"PartitionFilters: \[[^\]]*bucket", capsys.readouterr().out)
    assert [r.doc_id for r in one.collect()] == [3]


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (200, 201), (201, 200)]
    got = dict(components(spark.createDataFrame(pairs, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200}


def test_simhash_groups_match_all_pairs(spark):
    base = sentence("base", 400).split()
    texts = [None, "", "one two"] + [" ".join([*base[:i], "new", *base[i + 1 :]]) for i in range(0, 400, 8)] + [sentence(i, 50) for i in range(20)]
    texts.append(texts[5])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.bits % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    group = {i: i for i in got}
    for _ in got:
        for i in got:
            for j in got:
                if (got[i][0] ^ got[j][0]).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    assert {i: c for i, (_, c) in got.items()} == group
    assert got[0][0] == 0 and got[0][1] == got[1][1] == 0


def test_repeated_passages_match_a_plain_scan(docs, texts):
    seen, want = {}, {}
    for doc_id, text in enumerate(texts):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
        gone = set()
        for i in range(len(words) - 49):
            if seen.setdefault(tuple(words[i : i + 50]), doc_id) < doc_id:
                gone.update(range(i, i + 50))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        want[doc_id] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == want and any(n for _, n, _ in want.values())


def test_rows_without_a_doc_id_keep_their_passages(spark):
    text = sentence("passage", 60)
    docs = spark.createDataFrame([(None, text), (None, text), (2, text), (3, text)], "doc_id long, text string")
    got = [(r.doc_id, r.n_words, r.n_removed) for r in repeated_passages.remove_repeats(docs).collect()]
    assert sorted(got, key=str) == [(2, 60, 0), (3, 60, 60), (None, 60, 0), (None, 60, 0)]


def test_contamination_matches_a_plain_scan(spark, docs, texts):
    items = [(1, " ".join(texts[8].split()[3:25]).upper()), (2, "WORD"), (3, None), (4, "?!"), (5, sentence("absent")), (6, "漢字")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        words = split(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    want = {}
    for doc_id, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if match := windows.get(tuple(words[i : i + size])):
                    found |= match
                    hit.update(range(i, i + size))
        want[doc_id] = (len(words), len(hit), found)
    for limit in (100_000, 0):
        got = decontamination.contamination(docs, benchmark, broadcast_rows=limit).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, set(r["items"])) for r in got} == want


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = ["hot"] * 90 + [f"pair{i // 2}" for i in range(60)] + [f"single{i}" for i in range(97)] + [None, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.shard_documents(docs, shards=8, block_rows=20).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.size == len(texts[r.doc_id] or "") + 1 and r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode())
    assert len(rows) == 250 and len(slots) == 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    pairs = {}
    for r in rows:
        pairs.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert sum(len(pairs[f"pair{i}"]) > 1 for i in range(30)) <= 3
    assert len(pairs["hot"]) <= 5


@pytest.mark.parametrize(
    ("sizes", "most_split"),
    [([100] * 20, 7), ([1000, *[2 + i % 12 for i in range(260)]], 8)],
    ids=["large groups", "one hot text and small groups"],
)
def test_groups_stay_together_in_a_table_of_copies_only(spark, sizes, most_split):
    texts = [f"text {i}" for i, size in enumerate(sizes) for _ in range(size)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shards, held = {}, [0] * 8
    for r in sharding.shard_documents(docs, shards=8, block_rows=50).collect():
        shards.setdefault(texts[r.doc_id], set()).add(r.shard)
        held[r.shard] += 1
    assert sum(held) == len(texts) and max(held) - min(held) <= 1
    assert sum(len(s) > 1 for s in shards.values()) <= most_split
    assert len(shards["text 0"]) <= sizes[0] // min(held) + 2


def test_neighbours_are_exact_cosines_in_order(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 16)).astype("f4").astype(float)
    vectors[300:] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    table = spark.createDataFrame(rows, "id long, vector array<float>")
    got = neighbours.nearest(table, table.where("id % 50 = 0"), block=64).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 400, 50):
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        scores = unit @ unit[query]
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert [r.score for r in mine] == pytest.approx([scores[r.vec_id] for r in mine])
        hits += len({r.vec_id for r in mine} & {int(i) for i in sorted(set(range(400)) - {query}, key=lambda i: (-round(scores[i], 12), i))[:5]})
    assert hits >= 0.9 * 40
    few = table.where("id < 3")
    assert neighbours.nearest(few, few).count() == 6


def test_neighbour_search_stores_each_vector_once(spark):
    vectors = np.random.default_rng(2).normal(size=(60, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<float>")
    with recorded_work() as made:
        assert neighbours.nearest(table, table.where("id % 50 = 0")).count() == 10
    assert max(spark.read.parquet(folder).count() for folder in made) == 60


def test_languages_of_unseen_texts(spark):
    alphabets = {"aa": "abcde ", "bb": "efghi ", "cc": "ijkla "}
    rng = random.Random(5)
    rows = [(lang, "".join(rng.choices(letters, k=rng.randint(30, 300)))) for lang, letters in alphabets.items() for _ in range(120)]
    table = spark.createDataFrame(rows, "lang string, text string")
    model = language.fit(table.where(F.crc32(F.encode("text", "UTF-8")) % 3 != 0), per_language=60)
    found = language.identify(table.where(F.crc32(F.encode("text", "UTF-8")) % 3 == 0).withColumn("score", F.lit("x")), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.98 and all(0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !? 34",)], "text string")
    assert {(r.lang_pred, r.score) for r in language.identify(odd, model).collect()} == {("und", 0.0)}


def test_copies_of_a_text_do_not_change_the_language_model(spark):
    rows = [(lang, sentence((lang, i))) for lang in ("aa", "bb") for i in range(60)]
    models = [language.fit(spark.createDataFrame(rows + rows[:3] * copies, "lang string, text string"), per_language=30) for copies in (0, 200)]
    assert np.array_equal(models[0].weights, models[1].weights) and np.array_equal(models[0].reliability, models[1].reliability)


def test_repeated_line_runs_go_wherever_they_stand(spark):
    run = "\n".join(f"shared line number {i}" for i in range(40))
    own = ["\n".join(sentence((d, i), 6) for i in range(15)) for d in range(3)]
    texts = [f"{own[0]}\n{run}", f"{own[1]}\n{run}\n{own[2]}", None, "", "one line", "one line"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, text_key string")
    got = {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(docs).collect()}
    assert got[0] == texts[0] and [got[i] for i in range(2, 6)] == texts[2:]
    assert all(line in got[1] for line in f"{own[1]}\n{own[2]}".split("\n"))
    assert got[1].count("shared line") < 15


def test_short_repeated_line_runs_are_removed_whole(spark):
    runs = {n: [f"run of {n}, line {i}" for i in range(n)] for n in range(2, 9)}
    own = [[sentence((d, i), 6) for i in range(40)] for d in range(9)]
    texts = ["\n".join([*own[0], *[line for run in runs.values() for line in [*run, sentence(run[0], 5)]]])]
    texts += ["\n".join([*own[n][: 3 * n], *runs[n], *own[n][3 * n :]]) for n in runs]
    texts += ["a\na\na\na\nb", "\n\n" + "\n".join(runs[3]) + "\n", "alone\n\nrun of 4, line 1\nalone too"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed_chunks) for r in line_chunks.remove_repeated_chunks(docs).collect()}
    want = [(texts[0], 0), *[("\n".join(own[n]), 1) for n in runs], ("a\na\nb", 1), ("", 1), (texts[-1], 0)]
    assert [got[i] for i in range(len(texts))] == want


def page(body, number):
    links = "".join(f'<li><a href="/{i}">menu {i}</a></li>' for i in range(number % 4 + 2))
    return f"<html><head><title>t</title><script>if (a<b) x='</p>'</script></head><body><nav><ul>{links}</ul></nav><div class='ad box'>buy {number}</div>{body}<footer>&copy; us</footer></body></html>"


def test_main_text_of_marked_and_unmarked_articles(spark):
    rows = []
    for i in range(6):
        text = f"<h1>Title {i}</h1><p>First <b>bo</b>ld &amp;\n part {sentence(i)}<p>Second.</p>"
        comments = "<div class='comments'><p>me too</p></div>" * (i % 2)
        rows.append((i, "https://a.example/x", page(f"<article>{text}{comments}</article>", i)))
        rows.append((100 + i, "http://b.example:80/y", page(f"<div id='content'>{text}</div><div class='sidebar'><p>{sentence(-i, 90)}</p></div>", i)))
    rows += [(200, None, None), (201, "https://a.example/", ""), (202, "https://a.example/", "plain < text")]
    got = {r.page_id: r for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(6):
        want = f"Title {i} First bold & part {sentence(i)} Second."
        assert got[i].text == got[100 + i].text == want and got[i].n_chars == len(want)
    assert got[200].text == got[201].text == "" and len(got) == 15


@pytest.mark.parametrize(
    ("between", "kept"),
    [
        ("<svg class='i'/>", ""),
        ("<svg><svg><text>x</text></svg><text>x</text></svg>", ""),
        ("<svg><title>x</title><path d='M0'/></svg >", ""),
        ("<button>", ""),
        ("<select name=a><option>", ""),
        ("<button>open <p>middle</p><button>x</button>", "open middle"),
        ("<svg-icon name='a'></svg-icon>", ""),
        ("<button-group>more</button-group>", "more"),
        ("<iframe src='a' />", ""),
        ("<script>if (a<b) x='<svg>'</script><svg>x</svg>", ""),
        ("<title-bar>bar</title-bar><textarea><p>x</textarea>", "bar"),
    ],
)
def test_text_behind_page_parts_that_are_left_out_stays(between, kept):
    _, blocks = page_wrappers.parse(f"<p>one</p>{between}<p>two</p>")
    assert " ".join(text for text, _ in blocks) == " ".join(f"one {kept} two".split())


@pytest.mark.parametrize(
    "operator",
    [
        packing.pack_documents,
        simhash.near_duplicates,
        repeated_passages.remove_repeats,
        sharding.shard_documents,
        line_chunks.remove_repeated_chunks,
        lambda docs: language.identify(docs, language.fit(docs.withColumn("lang", F.col("part")))),
        lambda docs: page_text.extract_main_text(docs.select(F.col("doc_id").alias("page_id"), F.col("part").alias("url"), F.col("text").alias("html"))),
        lambda docs: decontamination.contamination(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
        lambda docs: neighbours.nearest(*[docs.select(F.col("doc_id").alias("id"), F.array(F.lit(1.0).cast("float")).alias("vector"))] * 2),
    ],
)
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.where("false")).count() == 0


def test_empty_store(docs, tmp_path):
    folder = f"file://{tmp_path}/store"
    token_store.write_store(docs.where("false"), folder)
    assert token_store.read_ids(token_store.look_up(docs.select("doc_id"), folder), folder).count() == 0


DOCUMENTS = "doc_id long, text string, lang string, n_chars long"


def test_stages_take_empty_tables_and_documents_without_languages(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    empty = spark.createDataFrame([], DOCUMENTS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
    rows = [(1, "some text", None, 9), (2, "12 !?", None, 5), (3, None, None, None), (4, "漢字", None, 2)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, DOCUMENTS), str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_one_row_of_each_group_of_near_duplicates_stays(spark, tmp_path):
    a, b, c = (sentence(name, 60) for name in "abc")
    rows = [(7, a), (3, a), (3, a), (None, a), (None, b), (None, b), (3, c)]
    docs = spark.createDataFrame([(i, t, None, len(t)) for i, t in rows], DOCUMENTS)
    kept = corpus_pipeline.without_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(a, 3), (b, None), (c, 3)])


def test_benchmark_passages_count_for_each_row_by_itself(spark, tmp_path):
    item, a, b = (sentence(name, 20) for name in ("item", "a", "b"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"{a} {item}"), (None, a), (5, f"{b} {item}"), (5, b), (6, item), (7, None)]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in rows], DOCUMENTS)
    kept = corpus_pipeline.without_benchmark_passages(spark, docs, str(tmp_path)).collect()
    assert sorted([(r.doc_id, r.text) for r in kept], key=str) == sorted([(None, a), (5, b), (7, None)], key=str)
