"""Exact token counts at every prefix of a text.

How many tokens the first n characters of a text make is stored for every n, as
one signed byte: the change from the prefix before. Truncation and budget
questions are then running sums, and no text is encoded again.

The counts come from dynamic programming. A word's encoding ends in the one token
that fits the last token of what stands before it, so each prefix adds one token
to a shorter prefix.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewise.llm.pieces import LONGEST, ByteLevelBpe, Remembered, load_bpe


#: Pieces whose words are the same in every prefix: without contractions, and with single line breaks at most.
PLAIN = re.compile(r" ?[^\s']+(?:\n[^\s']+)*")


class PrefixCounter:
    """Token counts of all prefixes of a piece of text."""

    #: Prefixes and pairs of tokens that are remembered at a time.
    MOST = 800_000

    def __init__(self, bpe: ByteLevelBpe):
        self.bpe = bpe
        self.longest = max(map(len, bpe.vocabulary))
        self.tokens = {token: token for token in bpe.vocabulary}
        self.fits: dict[tuple[str, str], bool] = {}
        #: For each prefix of a word: its tokens, the last of them, and the steps that led there.
        self.known: dict[str, tuple[int, str, bytes]] = {"": (0, "", b"")}

    def follows(self, last: str, token: str) -> bool:
        """Whether the two tokens stay apart when encoded together."""
        fits = self.fits.get((last, token))
        if fits is None:
            if len(self.fits) >= self.MOST:
                self.fits.clear()
            fits = self.fits[last, token] = [t.value for t in self.bpe.model.tokenize(last + token)] == [last, token]
        return fits

    def word(self, chars: str) -> bytes:
        """The steps of a word given as vocabulary characters."""
        if len(chars) > LONGEST:
            return self.long_word(chars)
        if len(self.known) >= self.MOST:
            self.known = {"": (0, "", b"")}
        known, tokens, end = self.known, self.tokens, len(chars)
        while chars[:end] not in known:
            end -= 1
        before = known[chars[:end]]
        while end < len(chars):
            end += 1
            for start in range(max(0, end - self.longest), end):
                token = tokens.get(chars[start:end])
                if token:
                    n, last, _ = known[chars[:start]]
                    if not n or self.follows(last, token):
                        break
            before = known[chars[:end]] = (n + 1, token, before[2] + bytes([(n + 1 - before[0]) & 255]))
        return before[2]

    def long_word(self, chars: str) -> bytes:
        """The same without remembering the prefixes."""
        states = [(0, "")]
        for end in range(1, len(chars) + 1):
            for start in range(max(0, end - self.longest), end):
                n, last = states[start]
                if chars[start:end] in self.tokens and (not n or self.follows(last, chars[start:end])):
                    break
            states.append((n + 1, chars[start:end]))
        return bytes([(b - a) & 255 for (a, _), (b, _) in pairwise(states)])

    def by_character(self, word: str) -> bytes:
        """The steps of a word, those of a character's bytes taken together."""
        steps = self.word(self.bpe.as_chars(word))
        if len(steps) == len(word):
            return steps
        each = iter(steps)
        return bytes([sum(islice(each, len(c.encode("utf-8", "replace")))) & 255 for c in word])

    def counts(self, word: str) -> list[int]:
        """Tokens in each prefix of a word, by characters."""
        return np.cumsum(np.frombuffer(self.by_character(word), np.int8), dtype=np.int64).tolist()

    def ordinary(self, text: str) -> list[int]:
        """Tokens in each prefix of a text without special tokens, by characters.

        A prefix that ends within white space ends in one run of it, even where
        the next word takes the run's last space; and an apostrophe with one
        letter is no contraction yet where two letters make one.
        """
        counts: list[int] = []
        base = before_run = 0
        run = ""
        for word in self.bpe.split(text):
            own = self.counts(word)
            total = base + own[-1]
            if word in ("'re", "'ve", "'ll"):
                own[1] = 2
            for i, (char, n) in enumerate(zip(word, own)):
                if char.isspace():
                    if not run:
                        before_run = base
                    run += char
                    counts.append(before_run + (n if len(run) == i + 1 else self.counts(run)[-1]))
                else:
                    run = ""
                    counts.append(base + n)
            base = total
        return counts

    def steps(self, piece: str) -> bytes:
        """The change of the count with each character of the piece, as signed bytes."""
        if PLAIN.fullmatch(piece) and not self.bpe.any_special.search(piece):
            return b"".join(map(self.by_character, self.bpe.split(piece)))
        counts: list[int] = [0]
        base = at = 0
        for found in self.bpe.any_special.finditer(piece):
            # The start of a special token is ordinary text until its last character comes.
            part = self.ordinary(piece[at : found.end() - 1])
            counts += [base + n for n in part]
            base += (part[found.start() - at - 1] if found.start() > at else 0) + 1
            counts.append(base)
            at = found.end()
        counts += [base + n for n in self.ordinary(piece[at:])]
        return bytes([(b - a) & 255 for a, b in pairwise(counts)])


@lru_cache(maxsize=2)
def remembered_steps(path: str) -> Remembered:
    return Remembered(PrefixCounter(load_bpe(path)).steps, 600_000)


def count_prefixes(text: Column, tokenizer: str) -> Column:
    """A struct of n_tokens and prefix_steps for each text, for the byte-level BPE JSON file `tokenizer`.

    `prefix_steps` holds a signed byte per character; the sum of the first n is
    the exact number of tokens in the first n characters. Null texts count as
    empty ones and have no steps.
    """

    @F.pandas_udf("n_tokens bigint, prefix_steps binary")
    def count(texts: pd.Series) -> pd.DataFrame:
        steps = [remembered_steps(tokenizer).of_text(t) for t in texts]
        totals = [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps]
        return pd.DataFrame({"n_tokens": totals, "prefix_steps": steps})

    return count(text)


def tokens_within(prefix_steps: Column, n_chars: int) -> Column:
    """Number of tokens in the first `n_chars` characters."""

    @F.pandas_udf("bigint")
    def count(steps: pd.Series) -> pd.Series:
        return steps.map(lambda s: int(np.frombuffer(s, np.int8)[:n_chars].sum(dtype=np.int64)), na_action="ignore")

    return count(prefix_steps)


def longest_prefix(prefix_steps: Column, budget: int) -> Column:
    """Number of characters in the longest prefix of at most `budget` tokens."""

    @F.pandas_udf("bigint")
    def length(steps: pd.Series) -> pd.Series:
        def fit(s: bytes) -> int:
            inside = np.flatnonzero(np.cumsum(np.frombuffer(s, np.int8), dtype=np.int64) <= budget)
            return int(inside[-1]) + 1 if len(inside) else 0

        return steps.map(fit, na_action="ignore")

    return length(prefix_steps)
