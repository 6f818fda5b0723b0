"""Fast exact encoding of texts with a tokenizer file of the ``tokenizers`` library.

Byte-level vocabularies cut a text into pieces before they merge bytes, and a piece never reaches
across a space that follows a visible character. So a text is cut at those spaces, and the ids of
every word are kept for its next occurrence: most words of a corpus are encoded once per worker.
"""

from __future__ import annotations

import json
import os
import re
from array import array

from tokenizers import Tokenizer

#: Characters for which PIECES below cuts words exactly as the byte-level pre-tokenizer does.
_PLAIN = re.compile("[\t\n\r -~À-ÖØ-öø-ÿ]*")
_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[0-9]+"
                     r"| ?[^\sA-Za-zÀ-ÖØ-öø-ÿ0-9]+|\s+(?!\S)|\s+")
#: A space after white space stays with it; so do spaces after characters whose class changed
#: between Unicode versions.
_HARD_SPACE = re.compile(" (?<=[\\s᠎​﻿] )")  # begins with the space: a faster search
_SOFT_SPACE = re.compile("(?<=[^\\s᠎​﻿]) ")
#: Characters of a text that are encoded at once, and of a word whose ids are kept.
_PART, _KEPT = 1 << 20, 64


def _words(text: str) -> list[str]:
    return _SOFT_SPACE.split(text) if _HARD_SPACE.search(text) else text.split(" ")


def _byte_characters() -> str:
    """The character that byte-level vocabularies write for each of the 256 byte values."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return "".join(chr(b if b in visible else next(hidden)) for b in range(256))


class TextEncoder(dict):
    """Ids of texts as little-endian unsigned 32-bit integers.

    Keeps the ids of up to ``limit`` words, and of as many older ones that it drops when the next
    ``limit`` words have come without them, so common words stay. Very long words aren't kept, and
    very long texts are encoded in parts, so memory is bounded.
    """

    def __init__(self, definition: str, limit: int = 300_000):
        super().__init__()
        self._older: dict[str, bytes] = {}
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._limit = limit
        self._pieces: dict[str, bytes] = {}
        self._bytes = _byte_characters()
        parts = json.loads(definition)
        cut = parts.get("pre_tokenizer") or {}
        self._added = [t["content"] for t in parts.get("added_tokens") or []]
        self._by_word = (parts.get("normalizer") is None and parts["model"]["type"] == "BPE"
                         and cut.get("type") == "ByteLevel" and not cut.get("add_prefix_space")
                         and cut.get("use_regex", True)
                         and not any(" " in t or t.rstrip(",.").isalpha() for t in self._added))
        self._stops = {stop: self._merged(stop) for stop in ",."} if self._by_word else {}

    def encode(self, text: str) -> bytes:
        """The ids of one whole text, without special tokens around it."""
        if not self._by_word:
            return self._whole(text)
        if len(text) <= _PART:
            words = _words(text)
            return self._cut(words[0]) + b"".join(map(self.__getitem__, words[1:]))
        parts, start = [], 0
        while start <= len(text):
            space = _SOFT_SPACE.search(text, start + _PART)
            end = space.start() if space else len(text)
            words = _words(text[start:end])
            parts.append(self[words[0]] if start else self._cut(words[0]))
            parts.append(b"".join(map(self.__getitem__, words[1:])))
            start = end + 1
        return b"".join(parts)

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            # Most words are letters, with a comma or full stop at most: one piece, or two.
            if word.isalpha() and (word.isascii() or max(word) <= "ÿ"):
                ids = self._merged(" " + word)
            elif word[-1:] in self._stops and word[:-1].isalpha():
                ids = self[word[:-1]] + self._stops[word[-1]]
            else:
                ids = self._cut(" " + word)
        if len(word) <= _KEPT:
            if len(self) >= self._limit:
                self._older = self.copy()
                self.clear()
            self[word] = ids
        return ids

    def _cut(self, text: str) -> bytes:
        if not _PLAIN.fullmatch(text) or any(t in text for t in self._added):
            return self._whole(text)
        return b"".join([self._pieces.get(p) or self._piece(p) for p in _PIECES.findall(text)])

    def _piece(self, piece: str) -> bytes:
        ids = self._merged(piece)
        if len(piece) <= _KEPT:
            if len(self._pieces) >= self._limit:
                self._pieces.clear()
            self._pieces[piece] = ids
        return ids

    def _merged(self, piece: str) -> bytes:
        if piece.isascii() and piece[1:].isalpha():  # only the first may be written differently
            written = self._bytes[ord(piece[0])] + piece[1:]
        else:
            written = piece.encode().decode("latin-1").translate(self._bytes)
        return array("I", [t.id for t in self._model.tokenize(written)]).tobytes()

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


_encoders: dict[tuple[int, int], TextEncoder] = {}


def encoder_of(definition: str, kept_words: int = 300_000) -> TextEncoder:
    """The encoder of a tokenizer definition, kept for the life of a Python worker."""
    key = hash(definition), kept_words
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(definition, kept_words)
    return _encoders[key]


def read_definition(tokenizer_file: str | None = None) -> str:
    """The tokenizer file's content; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    The driver reads it and broadcasts the content, so executors need no copy of the file.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
              encoding="utf-8") as file:
        return file.read()
