"""Counts of character n-grams against a plain version."""

from collections import Counter

import numpy as np
import pytest

from tabml.llm import language


def plain_counts(text):
    letters = "".join(c if c.isalpha() else " " for c in text.lower())
    words = letters.split()
    if not words:
        return Counter()
    # White space behind the last word counts once more than the end of the text.
    padded = f" {' '.join(words)} " + " " * letters.endswith(" ")
    found = Counter()
    for size in (1, 2, 3):
        for i in range(len(padded) - size + 1):
            value = 0
            for c in padded[i : i + size]:
                value = (value * 0x01000193 + ord(c) + 1) % 2**32
            found[((value ^ value >> 15) * 0x85EBCA6B % 2**32) >> 16] += 1
    return found


@pytest.mark.parametrize("slice_size", [1, 2, 3, 7, 1 << 20])
def test_counts_do_not_depend_on_slices(monkeypatch, slice_size):
    monkeypatch.setattr(language, "_SLICE", slice_size)
    for text in ["", " ", "1, 2", "a", "Ab", "  Der Hund, 3 Katzen;  und ", "Ünï çödé 漢字 𝒳y!!", "x" * 30, "a b\n\nc "]:
        counts = language.gram_counts(text)
        assert {int(i): int(counts[i]) for i in np.flatnonzero(counts)} == plain_counts(text), text
