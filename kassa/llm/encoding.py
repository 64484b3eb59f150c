"""Token ids of whole texts, word by word.

Most words of a corpus come again and again, while a tokenizer spends its time on every one of
them. For a tokenizer that drops white space, the ids of a text are those of its words in a row, so
``TextEncoder`` asks the tokenizers library once per word and keeps the answers as packed bytes.
Any other tokenizer encodes the whole text at once. Both ways give the library's own ids.
"""

from __future__ import annotations

import struct
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

# Words and stems kept per Python worker, some 200 bytes each. The frequent ones come early; when a
# store is full, further words are encoded each time they come.
KEPT_WORDS = 100_000
KEPT_STEMS = 150_000
_MARKS = ".,;:!?*&%$#|)-\""


class _Letters(dict):
    """How the tokenizer's model spells each letter, filled as characters come; a space stands for
    whatever the tokenizer doesn't leave in one piece with a letter before it."""

    def __init__(self, tokenizer: Tokenizer):
        self.pieces = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        pieces = self.pieces("a" + chr(code))
        self[code] = spelled = pieces[0][0][1:] if len(pieces) == 1 else " "
        return spelled


class TextEncoder:
    """``encode(text)`` gives the ids of the whole text as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {"": b""}
        self.stems: dict[str, bytes] = {"": b""}
        self.by_word = self._ids(" \n Ab  \n é. ") == self._ids("ab") + self._ids("é.")
        if self.by_word:
            self.letters = _Letters(self.tokenizer)
            self.by_word = self._letters("anderé") == self._ids("anderé")

    def _ids(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _letters(self, stem: str) -> bytes | None:
        """Ids of a word that the model takes in one piece: letters alone, after the tokenizer's own
        normaliser, which splits some letters and lower-cases others than Python does."""
        if stem.isascii():
            stem = stem.lower()
        else:
            stem = self.tokenizer.normalizer.normalize_str(stem).translate(self.letters)
            if " " in stem:
                return None
        ids = [token.id for token in self.tokenizer.model.tokenize(stem)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        """A word of letters with marks behind it has the ids of its letters, then those of the
        marks; any other is encoded whole."""
        stem = word.rstrip(_MARKS)
        marks = word[len(stem):]
        stems = self.stems
        ids = stems.get(stem)
        if ids is None:
            ids = self._letters(stem) if stem.isalpha() else None
            if ids is None:
                ids, marks = self._ids(word), ""
            elif len(stems) < KEPT_STEMS:
                stems[stem] = ids
        if marks:
            if marks not in stems:
                stems[marks] = self._ids(marks)
            ids += stems[marks]
        if len(self.words) < KEPT_WORDS:
            self.words[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_word:
            return self._ids(text)
        known, new = self.words.get, self._word
        if "Σ" not in text and "<|" not in text:  # Sigma's lower case depends on its place
            lower = text.lower()
            if text.isascii() or is_normalized("NFC", text) and is_normalized("NFC", lower):
                text = lower
        words = text.replace("\n", " ").split(" ")
        return b"".join([ids if (ids := known(word)) is not None else new(word) for word in words])


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per Python worker, so that its words serve all the worker's tasks."""
    return TextEncoder(path)
