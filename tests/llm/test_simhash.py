"""Fingerprints against a bit-by-bit version, and groups for any number of blocks. All texts are made up for the tests."""

import random

import pytest
import xxhash

from tabml.llm import simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one two THREE", "Ünï çödé Ä漢字 B!", "a b c d a b c d a b c d", " ".join(map(str, range(999)))])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash.text_fingerprint(text, 4) == plain_fingerprint(text)


def test_groups_do_not_depend_on_the_number_of_blocks(spark):
    rng = random.Random(4)
    base = [" ".join(rng.choices("abcdefghijklmnop", k=150)) for _ in range(12)]
    texts = [*base, *[text + " " + "tail" * i for text in base for i in range(3)], None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    results = [sorted(map(tuple, simhash.near_duplicates(docs, blocks=blocks).collect())) for blocks in (5, None, 8)]
    assert results[0] == results[1] == results[2]
    assert [simhash.blocks_for(n, 4) for n in (0, 1_000, 200_000, 100_000_000, 10**10)] == [5, 5, 6, 7, 9]
