"""A pretrained byte-level BPE vocabulary, loaded from a file, and its pre-tokenization pattern."""

import base64
import os
import sys
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import regex
import tiktoken

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokenization pattern used to build the published rank files.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NONCHARACTER = "\uffff"

Splitter = Callable[[str], list[str]]


@dataclass(frozen=True)
class Tokenizer:
    """BPE merge ``ranks``, which also serve as token ids, and the pre-tokenization ``pattern``."""

    ranks: dict[bytes, int]
    pattern: str = PATTERN

    @classmethod
    def load(cls, path: str | None = None, pattern: str = PATTERN) -> "Tokenizer":
        """Load a rank file, by default ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.

        The file is only needed on the driver.
        """
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        lines = map(bytes.split, file.read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def text_encoding(self) -> tiktoken.Encoding:
        """Return an encoder that pre-tokenizes its input into words."""
        return self._encoding(self.pattern)

    def word_encoding(self) -> tiktoken.Encoding:
        """Return an encoder that treats its input as a single word."""
        return self._encoding("(?s).+")

    def splitter(self) -> Splitter:
        """Return a function that splits text into words exactly as ``text_encoding`` does.

        The ``regex`` module may support a newer Unicode version than tiktoken. Characters that
        only ``regex`` recognizes are matched as unassigned code points.
        """
        word_pattern = regex.compile(self.pattern)
        unknown_chars = _find_chars_unknown_to_tiktoken(self.pattern)
        translation_table = dict.fromkeys(map(ord, unknown_chars), _NONCHARACTER)

        def split(text: str) -> list[str]:
            if text.isascii() or unknown_chars.isdisjoint(text):
                return word_pattern.findall(text)
            matches = word_pattern.finditer(text.translate(translation_table))
            return [text[match.start() : match.end()] for match in matches]

        return split

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "clickweir", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


def _find_chars_unknown_to_tiktoken(pattern: str) -> frozenset[str]:
    """Find characters that match a Unicode property of the pattern in ``regex`` but not tiktoken."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    unknown = set()
    for property_pattern in set(regex.findall(r"\\p\{\w+\}", pattern)):
        encoder = Tokenizer(byte_ranks, f"{property_pattern}+").text_encoding()
        known = encoder.decode(encoder.encode_ordinary(all_chars))
        unknown |= set(
            "".join(regex.findall(f"{property_pattern}+", all_chars))
        ).difference(known)
    return frozenset(unknown)
