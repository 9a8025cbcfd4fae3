"""Token ids of whole texts, encoded inside Spark tasks with a ``tokenizers`` file.

The vocabulary splits texts at white space before anything else, so the ids of a
text are the ids of its white-space-separated words one after another. Each Python
worker therefore encodes a word once and keeps its ids as bytes.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words whose ids a worker keeps; at about 250 bytes each this bounds the cache to some 100 MB.
CACHED_WORDS = 400_000
#: White space to Python's ``str.split``, but parts of words to the tokenizer.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_WORD = re.compile(rf"[\S{_SEPARATORS}]+")
#: Letters that normalisation only makes small, then punctuation: the tokenizer cuts such a word between the two.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def tokenizer_json(path: str | None = None) -> str:
    """Text of the tokenizer file at ``path`` (default: the shipped name in ``$TOKENIZER_DIR``).

    Read once on the driver and sent to the tasks, so executors need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class _WordIds(dict):
    """Word -> its ids as little-endian unsigned 32-bit integers.

    Once half of the allowed words are in, they become the older half, and words found there are
    taken over when they occur again; so frequent words stay and rare ones go.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenize = self.tokenizer.model.tokenize
        # The vocabulary spells letters outside ASCII by their UTF-8 bytes.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {code: spell(chr(code))[0][0] for code in range(0xDF, 0x100)}
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if word in self.older:
            ids = self.older[word]
        elif plain := _PLAIN_WORD.fullmatch(word):
            letters, punctuation = plain.groups()
            lower = letters.lower()
            if punctuation:
                ids = self[lower] + self[punctuation]
            elif lower != word:
                ids = self[lower]
            else:
                found = self.tokenize(word if word.isascii() else word.translate(self.spelling))
                ids = struct.pack(f"<{len(found)}I", *[t.id for t in found])
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(self) >= CACHED_WORDS // 2:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


def split_words(text: str) -> list[str]:
    """The words of ``text`` between what the tokenizer takes for white space."""
    for separator in _SEPARATORS:
        if separator in text:
            return _WORD.findall(text)
    return text.split()


_encoders: dict[int, _WordIds] = {}


def encoder(definition: str) -> Callable[[str | None], bytes]:
    """A function from a text to its ids as unsigned 32-bit bytes; null and empty texts have none."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = _WordIds(definition)
    words = _encoders[key]
    return lambda text: b"".join([words[w] for w in split_words(text)]) if text else b""
