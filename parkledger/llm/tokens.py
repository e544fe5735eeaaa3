"""Token ids of whole texts with a byte-level BPE vocabulary, as little-endian unsigned 32-bit numbers.

A token never reaches from a word into the space before the next one, so texts are cut at their spaces
and the tokens of words are remembered. That may not hold where other white space follows a space;
such texts are encoded in one piece, and those with very long runs of white space by the vocabulary's own
tokenizer, which needs no deep stack for them. Added tokens, such as an end mark written out in a text, are
cut out first.
"""

from __future__ import annotations

import base64
import json
import re
from array import array
from functools import cached_property, lru_cache

import tiktoken
from tokenizers import Tokenizer

#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: So many words are remembered in each Python process.
REMEMBERED_WORDS = 600_000
_LONG_SPACE = re.compile(r"(?<!\s)\s{50000}")


class _SpacesTogether(Exception):
    """White space follows a space."""


class Encoder:
    """Encodes texts with a vocabulary, given as the contents of its ``.tiktoken`` and ``.json`` files."""

    def __init__(self, ranks: bytes, tokenizer: str):
        pairs = (line.split() for line in ranks.splitlines() if line)
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encoding = tiktoken.Encoding(
            "texts", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={}
        )
        self._words: dict[str, bytes] = {}
        self._tokenizer_text = tokenizer
        self._added = {t["content"]: array("I", [t["id"]]).tobytes() for t in json.loads(tokenizer)["added_tokens"]}
        self._cuts = re.compile("(" + "|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) + ")")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._tokenizer_text)

    def _plain(self, text: str) -> bytes:
        if len(text) >= 50_000 and _LONG_SPACE.search(text):
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self._encoding.encode_ordinary(text)).tobytes()

    def _word(self, word: str) -> bytes:
        """The tokens of a word with the space before it."""
        if not word or word[0].isspace():
            raise _SpacesTogether
        found = self._plain(" " + word)
        if len(self._words) < REMEMBERED_WORDS:
            self._words[word] = found
        return found

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self._added):
            return b"".join(self._added.get(part) or self._between(part) for part in self._cuts.split(text) if part)
        return self._between(text)

    def _between(self, text: str) -> bytes:
        """The tokens of a text without added ones."""
        first, *rest = text.split(" ")
        known, word = self._words.get, self._word
        try:
            return self._plain(first) + b"".join([known(w) or word(w) for w in rest])
        except _SpacesTogether:
            return self._plain(text)


@lru_cache(maxsize=2)
def encoder(ranks: bytes, tokenizer: str) -> Encoder:
    """One encoder for all tasks that a Python process runs."""
    return Encoder(ranks, tokenizer)
