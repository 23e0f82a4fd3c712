"""Byte-level BPE ids of whole texts, merging every distinct word once.

A byte-level BPE tokenizer cuts a text into words before it merges, and never
merges across words. The ids of a text are therefore the ids of its words in
order, and since corpora repeat their words, most of them come from a bounded
table of words seen before.
"""

from __future__ import annotations

import functools
import re

import numpy as np

# Latin letters whose class is the same in every Unicode version; with ASCII
# they are the alphabet of the texts that are cut into words here.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_OTHER_ALPHABET = re.compile(rf"[^\x00-\x1b\x20-\x7e{_LETTERS}]")
# The word pattern of byte-level BPE vocabularies, for that alphabet.
_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s0-9{_LETTERS}]+|\s+(?!\S)|\s+")


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the
    characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder(dict):
    """Ids of whole texts as the ``tokenizers`` library gives them, without added special tokens.

    The mapping itself is the table of known words. ``max_words`` bounds it:
    when full it is started afresh, which costs time but never changes a
    result. Texts in another alphabet, or with the string of a special token
    in them, go through the library whole.
    """

    def __init__(self, tokenizer_file: str, max_words: int = 400_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self._model = self.tokenizer.model
        self._special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._characters = _byte_characters()
        self._max_words = max_words

    def __missing__(self, word: str) -> bytes:
        merged = self._model.tokenize(word.encode().decode("latin-1").translate(self._characters))
        ids = np.array([t.id for t in merged], dtype="<u4").tobytes()
        if len(self) >= self._max_words:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; a null text has none."""
        if not text:
            return b""
        if _OTHER_ALPHABET.search(text) or any(s in text for s in self._special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return b"".join(map(self.__getitem__, _WORDS.findall(text)))


@functools.lru_cache(maxsize=4)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per file and Python worker."""
    return WordEncoder(tokenizer_file)
