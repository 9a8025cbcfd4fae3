"""Alignment of two tokenizers against whole texts aligned character by character, with counts from a plain dictionary.

All texts here are made up for the tests.
"""

import os
import random
from collections import Counter

import pytest

from tabml.llm import token_alignment


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def plain_groups(tokenizers, text):
    """Groups of ids by the byte offsets at which decoded prefixes of both end."""
    a, b = tokenizers
    if not text or "▁" in text:
        return []
    a_ids, b_ids = a.encode(" " + text).ids, b.encode(text)
    a_ends, b_ends, end = [], [], 0
    for i in a_ids:
        end += len(a.id_to_token(i))
        a_ends.append(end)
    end = 0
    for i in b_ids:
        piece = b.id_to_piece(i)
        end += 1 if b.is_byte(i) else len(piece.replace("▁", " ").encode())
        b_ends.append(end)
    groups, before = [], -1
    for cut in sorted(set(a_ends) & set(b_ends)):
        groups.append(([i for i, e in zip(a_ids, a_ends) if before < e <= cut], [i for i, e in zip(b_ids, b_ends) if before < e <= cut]))
        before = cut
    return groups


def text_of(seed):
    rng = random.Random(seed)
    parts = ["the", "Straße", "  ", "\n", " \n ", "漢字", "don't", "123456", "<|endoftext|>", "<s>", "👩‍🚀", " ", "x=1;", "\t", "antidisestablishment", "...", "\x1c", "é", "\x00"]
    return "".join(rng.choice(parts) + rng.choice(["", " ", " ", "  "]) for _ in range(rng.randint(1, 60)))


def test_alignment_equals_that_of_whole_texts(spark, tokenizers):
    texts = [None, "", " ", "a", "  a  b ", "piece ▁ mark", "z" * 3000, *map(text_of, range(80))]
    texts += texts[10:14]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a int, groups string").repartition(6)
    groups = [plain_groups(tokenizers, text) for text in texts]
    links = [[(a, b) for a_ids, b_ids in found for a in a_ids for b in b_ids] for found in groups]
    counts = Counter(pair for found in links for pair in set(found))
    highest: dict[int, int] = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    for options in ({}, {"bucket_pairs": 500, "branch_rows": 200}):
        rows = token_alignment.align_documents(docs, **options).collect()
        assert len(rows) == len(texts)
        for r in rows:
            want, own = groups[r.doc_id], links[r.doc_id]
            assert r.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in want)
            assert (r.n_a, r.n_b, r.n_groups) == (sum(len(a) for a, _ in want), sum(len(b) for _, b in want), len(want))
            assert (r.n_links, r.count_sum) == (len(own), sum(counts[pair] for pair in own))
            assert r.n_best == sum(counts[pair] == highest[pair[0]] for pair in own)


def test_tables_without_tokens(spark):
    docs = spark.createDataFrame([(None, None), (2, "")], "doc_id long, text string")
    assert [tuple(r)[1:] for r in token_alignment.align_documents(docs).collect()] == [(0, 0, 0, 0, 0, 0, "")] * 2
    assert token_alignment.align_documents(docs.where("doc_id > 5")).collect() == []
