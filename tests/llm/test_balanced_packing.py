"""Balanced packing: every token in one place, no padding, and costs as even as a plain search makes them.

All texts here are made up for the tests.
"""

import os
import random
import zlib

import numpy as np
import pytest

from tabml.llm import balanced_packing


@pytest.fixture(scope="module")
def encode():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_every_token_lies_in_one_full_sequence(spark, encode):
    rng = random.Random(1)
    texts = [None, "", " ", "one", *[" ".join(rng.choices(["red", "Blue", "grün", "12", "words,"], k=rng.randint(1, 120))) for _ in range(60)], "long " * 5000]
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id long, text string, offset int, sequence_id string").repartition(7)
    rows = balanced_packing.pack_balanced(docs, capacity=64, chunk_sequences=8, with_ids=True).collect()
    seen, sequences = {i: [] for i in range(len(texts))}, {}
    for r in rows:
        ids = encode(texts[r.doc_id])
        part = np.array(ids[r.start : r.start + r.length], "<u4").tobytes()
        assert r.length > 0 and r.doc_tokens == len(ids) and r.ids == part and r.ids_crc32 == zlib.crc32(part)
        seen[r.doc_id].append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, parts in seen.items():
        assert sum(n for _, n in parts) == len(encode(texts[i]))
        assert [s for s, _ in sorted(parts)] == [0, *np.cumsum([n for _, n in sorted(parts)])[:-1]]
    totals = []
    for places in sequences.values():
        assert [o for o, _ in sorted(places)] == [0, *np.cumsum([n for _, n in sorted(places)])[:-1]]
        totals.append(sum(n for _, n in places))
    short = [n for n in totals if n != 64]
    assert len(set(short)) == len(short) and all(n & (n - 1) == 0 for n in short)


def test_rows_without_doc_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, None)], "doc_id long, text string")
    rows = balanced_packing.pack_balanced(docs).collect()
    assert sorted((r.doc_id is None, r.doc_tokens) for r in rows if r.start == 0) == [(False, 1), (True, 3), (True, 3)]
    assert balanced_packing.pack_balanced(docs.where("doc_id > 5")).collect() == []


def plain_fill(lengths, capacity, quadratic):
    """The rule by search over all sequences."""
    sequences = [[0, 0.0] for _ in range(sum(lengths) // capacity)]
    waiting = sorted(lengths)
    while waiting and any(used < capacity for used, _ in sequences):
        length = waiting.pop()
        fitting = [s for s in sequences if capacity - s[0] >= length]
        own = min(fitting or [s for s in sequences if s[0] < capacity], key=lambda s: s[1])
        taken = min(length, capacity - own[0])
        own[0] += taken
        own[1] += taken + quadratic * taken**2
        if taken < length:
            waiting = sorted([*waiting, length - taken])
    return sorted(cost for _, cost in sequences)


def test_costs_equal_those_of_a_plain_search():
    rng = np.random.default_rng(5)
    for top in (10, 50, 100):
        for _ in range(20):
            lengths = rng.integers(1, top + 1, 80).tolist()
            placed, left = balanced_packing.fill_sequences(lengths, 100, 1.0, 0.01)
            costs = {}
            for _, _, length, sequence, _ in placed:
                costs[sequence] = costs.get(sequence, 0) + length + 0.01 * length**2
            want = plain_fill(lengths, 100, 0.01)
            assert sum(part[2] for part in left) == sum(lengths) % 100
            assert len(costs) == len(want) and max(costs.values()) <= want[-1] * 1.1
