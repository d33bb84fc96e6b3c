"""Splits texts into pre-tokens at the same boundaries as tiktoken.

The `regex` package may use a newer Unicode version than tiktoken. Letters and digits added between the two versions
are unassigned code points to tiktoken, which places them in a different pre-token.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable
from functools import cache, cached_property

import regex
import tiktoken

# A noncharacter, which no version of Unicode will assign.
_UNASSIGNED = "\ufdd0"
_LISTED_CHARS = 1 << 18


class PreTokenizer:
    """A callable that returns the matches of a split pattern in a text. An empty text has no matches."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must have no capturing groups")
        self._newer = _tiktoken_unsupported_chars()

    def __call__(self, text: str) -> Iterable[str]:
        masked = (
            text
            if text.isascii() or self._newer.isdisjoint(text)
            else text.translate(self._masks)
        )
        # Building a list is faster, but uses ten times as much memory as the text.
        if masked is text and len(text) <= _LISTED_CHARS:
            return self._pattern.findall(text)
        return (
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        )

    @cached_property
    def _masks(self) -> dict[int, str]:
        return dict.fromkeys(map(ord, self._newer), _UNASSIGNED)


@cache
def _tiktoken_unsupported_chars() -> frozenset[str]:
    """Return the letters and digits recognised by `regex` but not by tiktoken.

    This relies on tiktoken dropping characters that its pattern does not match.
    """
    pattern = r"[\p{L}\p{N}]"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    regex_chars = "".join(
        filter(regex.compile(pattern).match, map(chr, range(sys.maxunicode + 1)))
    )
    encoding = tiktoken.Encoding(
        "letters and digits",
        pat_str=pattern,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    return frozenset(regex_chars).difference(
        encoding.decode(encoding.encode_ordinary(regex_chars))
    )
