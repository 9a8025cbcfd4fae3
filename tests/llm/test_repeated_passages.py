"""Passages that differ only in one long word whose letters are made to collide in polynomial hashes."""

from tabml.llm.repeated_passages import remove_repeats


def test_different_long_words_are_told_apart(spark):
    bits = [i.bit_count() % 2 for i in range(2048)]
    words = ["".join("ab"[bit ^ flip] for bit in bits) for flip in (0, 1)]
    around = " ".join(f"w{i}" for i in range(49))
    rows = [(1, f"{around} {words[0]}"), (2, f"{around} {words[1]}"), (3, f"{around} {words[0]} more")]
    got = {r.doc_id: r.n_removed for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 0, 2: 0, 3: 50}
