"""Token ids of whole texts, encoded word by word with a cache.

For a tokenizer that drops white space, a text's ids are those of its words in a row. Words
repeat, so most ids come from a dictionary and only new words are encoded.
"""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer

# Lower-case words of these characters need no normalising, and the tokenizer's split pattern
# comes down to the one below; all other words are encoded as they are.
PLAIN = re.compile("[!-@\\[-~ß-öø-ÿ]+")
PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")

# Byte-level vocabularies write the bytes without a printable character as code points from 256.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


class WordIds(dict):
    """Maps a white-space-free word in UTF-8, A-Z lower-cased, to its ids as packed unsigned ints."""

    def __init__(self, path: str, most: int = 600_000):
        super().__init__()
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        self.model = self.whole.model
        self.parts: dict[str, bytes] = {}
        self.most = most

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace").lower()
        if PLAIN.fullmatch(text):
            ids = b"".join([self.parts.get(p) or self._part(p) for p in PARTS.findall(text)])
        else:
            ids = self._packed(self.whole.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids)
        if len(self) < self.most:
            self[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        shown = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_CHARS)
        ids = self._packed([t.id for t in self.model.tokenize(shown)])
        if len(self.parts) < self.most:
            self.parts[part] = ids
        return ids

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return np.array(ids, dtype="<u4").tobytes()

    def text(self, text: str | None) -> bytes:
        """The packed ids of a whole text."""
        words = (text or "").encode("utf-8", "replace").lower().split()
        return b"".join(map(self.__getitem__, words))
