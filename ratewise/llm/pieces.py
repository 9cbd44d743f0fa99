"""Cuts texts into pieces that a byte-level BPE tokenizer encodes independently, and remembers what each gives.

A single space between two characters that aren't white space always starts a
new token, so a text may be cut before each of them. Few pieces are new in a
large corpus, which makes a lookup much cheaper than encoding the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import regex
import tiktoken
from tokenizers import Tokenizer

#: How the tokenizers split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SINGLE_SPACE = re.compile(r"(?<!\s) (?!\s)")
TWO_SPACES = re.compile(r"\s\s")
#: Longer pieces are rare and large, so they aren't remembered.
LONGEST = 64
#: Each byte as the character that stands for it in vocabularies: itself if it prints, else one from 256 on.
PRINTING = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: b for b in PRINTING} | {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*PRINTING}))}


def tokenizer_path(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def cut(text: str) -> list[str]:
    """The pieces of a text without the space between each two; only the first one may begin with white space."""
    return SINGLE_SPACE.split(text) if TWO_SPACES.search(text) else text.split(" ")


class Remembered(dict):
    """What `value` gives for each piece after a text's first one, up to a bounded number of pieces."""

    def __init__(self, value: Callable[[str], bytes], most: int = 1_000_000):
        super().__init__()
        self.value, self.most = value, most

    def __missing__(self, piece: str) -> bytes:
        found = self.value(f" {piece}")
        if len(piece) <= LONGEST:
            if len(self) >= self.most:
                self.clear()
            self[piece] = found
        return found

    def of_text(self, text: str | None) -> bytes:
        """The values of all pieces of a text in a row; null counts as empty."""
        first, *rest = cut(text or "")
        return self.value(first) + b"".join(map(self.__getitem__, rest))


class ByteLevelBpe:
    """The byte-level BPE model in a tokenizer's JSON file, for pieces of text."""

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.model = self.whole.model
        self.vocabulary = self.whole.get_vocab(with_added_tokens=False)
        self.any_special = re.compile("|".join(re.escape(t.content) for t in self.whole.get_added_tokens_decoder().values()) or r"(?!)")
        self.split = regex.compile(SPLIT_PATTERN).findall
        # Ids follow the order of merges, so they serve as ranks for a library that is faster on short texts.
        byte_of = {char: byte for byte, char in BYTE_CHARS.items()}
        special = self.whole.get_added_tokens_decoder()
        ranks = {bytes(byte_of[ord(c)] for c in token): i for token, i in self.vocabulary.items() if i not in special}
        self.ordinary = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def as_chars(self, word: str) -> str:
        """The word's bytes as the characters that the vocabulary is written in."""
        return word.encode("utf-8", "replace").decode("latin-1").translate(BYTE_CHARS)

    def ids(self, piece: str) -> list[int]:
        """The piece's token ids; special tokens written out in it are read as such."""
        if self.any_special.search(piece):
            return self.whole.encode(piece, add_special_tokens=False).ids
        return self.ordinary.encode_ordinary(piece)


@lru_cache(maxsize=2)
def load_bpe(path: str) -> ByteLevelBpe:
    """The tokenizer at `path`, loaded once per process."""
    return ByteLevelBpe(path)
