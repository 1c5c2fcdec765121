"""Byte-level BPE encoding of texts with a cache of encoded words.

Byte-level BPE first splits a text into pre-tokens and never merges across
them. A space followed by anything but white space always starts a new
pre-token, so the pieces between such spaces can be encoded one by one, with
the tokenizers library, and remembered: most words of a text have been seen.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from typing import Any

from tokenizers import Tokenizer

CUT = re.compile(r" (?=\S)")
# A Latin word and the marks after it, if any, which are always pre-tokens of their own.
MARKED = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([.,;:!?]*)")
#: Pieces that a worker remembers, and the longest of them in characters.
REMEMBERED, LONGEST = 500_000, 64


def default_tokenizer(file_name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def read_vocabulary(path: str) -> bytes:
    """A tokenizer file's content; its size is fixed, so it can be broadcast to all workers."""
    with open(path, "rb") as file:
        return file.read()


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class SpaceRun(Exception):
    """Raised for a piece that begins with white space, where a text can't be cut."""


class WordCache(dict):
    """Encoded pieces, each without the space before it.

    ``value`` turns a piece's ids into what is kept, which can be added up. Pieces in ``known`` are
    looked up first; others are encoded on first use. A word with marks after it
    is put together from both, so only the word takes room. When REMEMBERED pieces
    are held, they are forgotten and the cache starts anew from ``known``.
    """

    def __init__(self, tokenizer: Tokenizer, value: Callable[[list[int]], Any], known: dict[str, Any] | None = None):
        super().__init__(known or {})
        self.tokenizer, self.value, self.known = tokenizer, value, known or {}
        self.marks: dict[str, Any] = {}
        self.model = tokenizer.model
        self.characters = {byte: character for character, byte in byte_characters().items()}
        self.space = self.characters[ord(" ")]

    def _word(self, word: str) -> Any:
        """A Latin word is one pre-token with the space before it, so the model takes it as it is."""
        # Printable ASCII characters stand for themselves.
        rest = word if word.isascii() else word.encode().decode("latin-1").translate(self.characters)
        return self.value([token.id for token in self.model.tokenize(self.space + rest)])

    def _encoded(self, text: str) -> Any:
        if text not in self.marks:
            found = self.value(self.tokenizer.encode(text, add_special_tokens=False).ids)
            if text[0] == " " or len(text) > 3:
                return found
            self.marks[text] = found
        return self.marks[text]

    def __missing__(self, piece: str) -> Any:
        if not piece or piece[0].isspace():
            raise SpaceRun
        marked = MARKED.fullmatch(piece)
        if marked and marked[2]:
            return self[marked[1]] + self._encoded(marked[2])
        found = self._word(piece) if marked else self._encoded(" " + piece)
        if len(piece) <= LONGEST:
            self[piece] = found
        return found


class BpeEncoder:
    """Encodes whole texts; ``value`` and ``known`` as for WordCache.

    Texts that hold an added token's string are given to the library whole, as
    are all texts if the vocabulary doesn't split them in the way described
    above.
    """

    def __init__(self, vocabulary: bytes, value: Callable[[list[int]], Any], known: dict[str, Any] | None = None):
        spec = json.loads(vocabulary)
        self.tokenizer, self.value = Tokenizer.from_buffer(vocabulary), value
        self.words = WordCache(self.tokenizer, value, known)
        self.added = [t["content"] for t in spec["added_tokens"]]
        split = spec["pre_tokenizer"] or {}
        self.by_word = (split.get("type"), split.get("add_prefix_space"), split.get("use_regex"), spec["normalizer"],
                        spec["post_processor"], spec["truncation"], spec["padding"]) == ("ByteLevel", False, True, None, None, None, None)

    def _whole(self, text: str) -> Any:
        return self.value(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def parts(self, text: str) -> list[Any]:
        """The kept values of a text's pieces, in order."""
        if not self.by_word or any(t in text for t in self.added):
            return [self._whole(text)]
        if len(self.words) >= REMEMBERED:
            self.words.clear()
            self.words.update(self.words.known)
        try:
            return self._cut(text.split(" "))
        except SpaceRun:
            return self._cut(CUT.split(text))

    def _cut(self, pieces: list[str]) -> list[Any]:
        first, *rest = pieces
        found = map(self.words.__getitem__, rest)
        return [self._whole(first), *found] if first else list(found)


@lru_cache(maxsize=2)
def worker_encoder(vocabulary: bytes, value: Callable[[list[int]], Any]) -> BpeEncoder:
    """An encoder that a worker process keeps from task to task, with the words it has seen."""
    return BpeEncoder(vocabulary, value)
