"""Fast exact encoding with a ``tokenizer.json``: each distinct word is encoded once per worker."""

from __future__ import annotations

import os
import string
import struct
from functools import lru_cache

from tokenizers import Tokenizer

#: Marks that end a run of letters for every pre-tokenizer. An apostrophe or underscore may not.
MARKS = "".join(c for c in string.punctuation if c not in "'_")
#: Letters below this one are normalized one by one, to one letter each.
PLAIN_END = 0x130


class _Unsplittable(Exception):
    """The text has white space that its words can't be encoded without."""


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes.

    Pre-tokenizers never join characters across a single space or line break
    between two visible characters, nor letters with the marks behind them, so
    words and marks are looked up one by one. A text with other white space
    beside a space is encoded whole, and so is one that holds a special token's
    string. Such a string becomes the token's id, as the tokenizer has it; with
    ``plain`` it is ordinary text, so that no text can pose as the end of another.
    The cache starts anew when full, which bounds memory.
    """

    def __init__(self, path: str, max_words: int = 900_000, plain: bool = False):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.special = () if plain else tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.max_words = max_words
        self.marks: dict[str, bytes] = {}
        self.line_starts: dict[str, bytes] = {}
        # How the model sees the space before a word of plain letters, e.g. as a letter of its own.
        self.space = self._pieces(" a")[:-1]
        # And how it sees each plain letter within a word.
        self.letters = {i: self._pieces(" a" + chr(i))[len(self.space) + 1 :] for i in range(PLAIN_END) if chr(i).isalpha()}
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Unsplittable
        ids = self._split(word, self)
        if ids is None:
            ids = self._letters(self.space, word) if self._plain(word) else self._whole(" " + word)
        self._make_room(self)
        self[word] = ids
        return ids

    def _line_start(self, word: str) -> bytes | None:
        """The ids of a word behind a line break, or None if it doesn't start with plain letters."""
        ids = self.line_starts.get(word)
        if ids is None:
            ids = self._letters("", word) if self._plain(word) else self._split(word, self.line_starts)
            if ids is not None:
                self._make_room(self.line_starts)
                self.line_starts[word] = ids
        return ids

    def _split(self, word: str, known: dict[str, bytes]) -> bytes | None:
        """The ids of plain letters, marks and maybe another line, or None for any other word."""
        line, broken, rest = word.partition("\n")
        stem = line.rstrip(MARKS)
        if len(stem) == len(word) or not self._plain(stem):
            return None
        after = self._line_start(rest) if broken else b""
        if after is None:
            return None
        marks = line[len(stem) :] + broken
        if marks not in self.marks:
            self._make_room(self.marks)
            self.marks[marks] = self._whole(marks)
        return (self[stem] if known is self else self._line_start(stem)) + self.marks[marks] + after

    def _make_room(self, known: dict[str, bytes]) -> None:
        if len(known) >= self.max_words:
            known.clear()

    @staticmethod
    def _plain(word: str) -> bool:
        return word.isalpha() and (word.isascii() or ord(max(word)) < PLAIN_END)

    def _pieces(self, text: str) -> str:
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return "".join(p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def _letters(self, before: str, word: str) -> bytes:
        return _packed([t.id for t in self.model.tokenize(before + word.translate(self.letters))])

    def _whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; a null or empty text has none."""
        if not text:
            return b""
        if any(s in text for s in self.special):
            return self._whole(text)
        first, *words = text.split(" ")
        try:
            if not first or first[-1].isspace():
                raise _Unsplittable
            return self._whole(first) + b"".join(map(self.__getitem__, words))
        except _Unsplittable:
            return self._whole(text)


@lru_cache(maxsize=1)
def encoder(path: str, plain: bool = False) -> WordEncoder:
    """This worker's encoder for a tokenizer file, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path, plain=plain)
