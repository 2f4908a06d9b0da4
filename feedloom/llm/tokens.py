"""Token ids of whole texts, word by word.

Pre-tokenizers of the byte-level kind never join text across an ASCII white space that
follows other text, so a text's ids are those of its words in a row. A word's ids are
remembered, which spares the tokenizer all words it has seen. Texts with wide white space or
with an added token, such as an end marker, go to the tokenizer whole.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import regex
from tokenizers import Tokenizer

WORDS = rb"\s*\S+|\s+$"
_words = re.compile(WORDS).findall
#: White space outside ASCII, in UTF-8: it can join with the white space of the next word.
WIDE_SPACE = rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
#: How byte-level tokenizers split a text when they name no pattern of their own.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Byte-level tokenizers write bytes as visible characters: those that are none in Latin-1
#: become the characters from U+0100, in order.
VISIBLE = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
#: The first byte of letters beyond the Latin ones, which are left to the tokenizer.
_BEYOND_LATIN = 0xC9


class _Pieces(dict):
    """Ids of the pieces that the pre-tokenizer cuts, as bytes."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenize = tokenizer.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        plain = piece.isascii() and piece.isalnum()  # written as it is
        visible = piece if plain else piece.encode().decode("latin-1").translate(VISIBLE)
        ids = self[piece] = array("I", [token.id for token in self.tokenize(visible)]).tobytes()
        return ids


class TokenIds(dict):
    """Encodes texts with a tokenizer file; at most ``limit`` words are remembered."""

    def __init__(self, path: str, limit: int = 1 << 21):
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        plan = json.loads(self.tokenizer.to_str())
        # the tokenizer finds these anywhere in a text, some of them after lower-casing it
        added = [re.escape(token["content"].encode()) for token in plan["added_tokens"]]
        self.joined = re.compile(b"|".join([WIDE_SPACE, *added]), re.IGNORECASE).search
        steps = plan["pre_tokenizer"].get("pretokenizers", [plan["pre_tokenizer"]])
        own = [step["pattern"]["Regex"] for step in steps if step["type"] == "Split"]
        # of the usual steps (composing, white space, lower case) only the last alters ASCII words
        self.normal = self.tokenizer.normalizer and self.tokenizer.normalizer.normalize_str
        self.split = regex.compile(own[0] if own else BYTE_LEVEL).findall
        self.drops_space = bool(own)  # a pattern of its own leaves out the space before a word
        self.pieces = _Pieces(self.tokenizer)

    def _whole(self, text: bytes) -> bytes:
        return array("I", self.tokenizer.encode(text.decode(), add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) + len(self.pieces) >= self.limit:
            self.clear()
            self.pieces.clear()
        if max(word) < _BEYOND_LATIN:
            text = word.decode()
            if self.normal:
                text = text.lower() if word.isascii() else self.normal(text)
            letters = text.lstrip(" ") if self.drops_space else text.removeprefix(" ")
            if letters.isalpha():  # one piece
                ids = self.pieces[letters if self.drops_space else text]
            else:
                ids = b"".join(map(self.pieces.__getitem__, self.split(text)))
        else:
            ids = self._whole(word)
        self[word] = ids
        return ids

    def encode(self, text: bytes | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if self.joined(text):
            return self._whole(text)
        return b"".join(map(self.__getitem__, _words(text)))


@lru_cache(maxsize=1)
def token_ids(path: str) -> TokenIds:
    """The encoder of a tokenizer file, which a Python worker keeps with its words for later tasks."""
    return TokenIds(path)
