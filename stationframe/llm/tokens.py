"""Fast encoding of whole texts with a byte-level BPE tokenizer."""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache
from string import punctuation

import pyarrow as pa
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
# Distinct units in each of the two generations that are kept between texts, and the longest
# one kept, in characters.
CACHED_UNITS, CACHED_LENGTH = 300_000, 32
OTHER_WHITE_SPACE = re.compile(r"[^\S \n]")
# The same among ASCII characters, which are quicker to look for one by one.
OTHER_ASCII_WHITE_SPACE = "\t\r\x0b\x0c\x1c\x1d\x1e\x1f"
# White space that forms a word of its own: all but the last character of a run before text.
LONG_GAPS = re.compile(r"([ \n]+)(?=[ \n][^ \n])")


def read_tokenizer(path: str | None = None) -> str:
    """Content of a tokenizer file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {byte: chr(byte) for byte in plain} | {byte: chr(256 + i) for i, byte in enumerate(others)}


class _Units(dict):
    """Ids of a word and the space before it, or of a newline and the word after it.

    Keys are the word, or the newline and the word; values are encoded when first asked for.
    A full dictionary becomes the older generation, from which units in use move back.
    """

    letters = _byte_letters()

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.tokenize = tokenizer.model.tokenize
        self.older: dict[str, bytes] = {}
        # Punctuation after words, of which there is little of different kinds.
        self.tail = lru_cache(maxsize=4096)(self._merge)
        self.space, self.newline = self.letters[ord(" ")], self._merge("\n")

    def _merge(self, word: str, before: str = "") -> bytes:
        """Ids of one whole word of the tokenizer's split, straight from its merge rules.

        ``before`` is the space before the word, as the vocabulary writes it.
        """
        if not (word.isascii() and word.isalpha()):
            word = word.encode().decode("latin-1").translate(self.letters)
        return packed_ids([token.id for token in self.tokenize(before + word)])

    def _encode(self, unit: str) -> bytes:
        if unit.isalpha():
            return self._merge(unit, self.space)
        head = unit.rstrip(punctuation)
        if head.isalpha():
            return self[head] + self.tail(unit[len(head) :])
        if head[1:].isalpha() and head[0] == "\n":
            ids = self.newline + self._merge(head[1:])
            return ids if head == unit else ids + self.tail(unit[len(head) :])
        text = unit if unit[:1] == "\n" else " " + unit
        return packed_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, unit: str) -> bytes:
        ids = self.older.get(unit) or self._encode(unit)
        if len(unit) <= CACHED_LENGTH:
            if len(self) >= CACHED_UNITS:
                self.older = dict(self)
                self.clear()
            self[unit] = ids
        return ids


# Packers of short runs of ids, by their number.
PACKERS = [struct.Struct(f"<{n}I").pack for n in range(64)]


def packed_ids(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    n = len(ids)
    return PACKERS[n](*ids) if n < len(PACKERS) else struct.pack(f"<{n}I", *ids)


class TextEncoder:
    """Encodes texts into token ids, as little-endian unsigned 32-bit integers.

    The tokenizer first splits a text into words, and merges bytes only within a word.
    Words never reach across a single space or newline, so a text is encoded from one to
    the next, and units seen before come from a bounded cache. The ids are those that the
    tokenizer gives for the whole text.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.units = _Units(self.tokenizer)

    def encode_whole(self, text: str) -> bytes:
        """Token ids of ``text`` in a single call of the tokenizer."""
        return packed_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str | None) -> bytes:
        """Token ids of ``text``; NULL counts as empty and has none."""
        if not text:
            return b""
        if text.isascii():
            others = any(c in text for c in OTHER_ASCII_WHITE_SPACE)
        else:
            others = OTHER_WHITE_SPACE.search(text)
        if others:
            return self.encode_whole(text)
        if not any(gap in text for gap in ("  ", "\n\n", " \n", "\n ")):
            return self._encode_words(text)
        body = text.rstrip(" \n")
        parts = LONG_GAPS.split(body)
        encoded = [self.encode_whole(x) if i % 2 else self._encode_words(x) for i, x in enumerate(parts)]
        if len(body) < len(text):
            encoded.append(self.encode_whole(text[len(body) :]))
        return b"".join(encoded)

    def _encode_words(self, text: str) -> bytes:
        """Ids of a text whose words are parted by single spaces or newlines."""
        first, *rest = text.replace("\n", " \n").split(" ")
        ids = b"".join(map(self.units.__getitem__, rest))
        return self.encode_whole(first) + ids if first else ids


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this Python process for a tokenizer file's content."""
    return TextEncoder(tokenizer_json)


def release_encoder() -> None:
    """Forget this process's encoder and give its memory back to the system."""
    text_encoder.cache_clear()
    pa.system_memory_pool().release_unused()
