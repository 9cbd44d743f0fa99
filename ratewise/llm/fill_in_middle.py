"""Rearranges texts for fill-in-the-middle training.

A text is cut at two line ends into prefix, middle and suffix, and the middle moves
to the end. To find a cut, a text's bytes are taken in blocks of fixed size. A Fenwick
tree holds how many lines end and how many characters begin in them. Walking down the
tree leads to the block with the wanted line end, and only that block is searched.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.columns import fresh_name

#: Bytes in a block.
BLOCK = 4096
NEW_LINE = 10
#: What marks the start of prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")


def first_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text begin a character."""
    return (data & 0xC0) != 0x80


class LineTree:
    """Finds where any line of a text ends. The last line may lack its line break."""

    def __init__(self, text: str | None):
        self.data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        starts = np.arange(0, len(self.data), BLOCK)
        place = np.arange(1, len(starts) + 1)
        # Node i covers as many blocks up to block i as the lowest set bit of i says.
        self.lines, self.chars = (np.zeros(len(starts) + 1, np.int64) for _ in range(2))
        if len(starts):
            for tree, marks in ((self.lines, self.data == NEW_LINE), (self.chars, first_bytes(self.data))):
                sums = np.r_[0, np.cumsum(np.add.reduceat(marks, starts, dtype=np.int64))]
                tree[1:] = sums[place] - sums[place & (place - 1)]
        self.n_lines = self._sum(self.lines) + int(len(self.data) > 0 and self.data[-1] != NEW_LINE)
        self.n_chars = self._sum(self.chars)

    @staticmethod
    def _sum(tree: np.ndarray) -> int:
        i, total = len(tree) - 1, 0
        while i:
            total += int(tree[i])
            i &= i - 1
        return total

    def end_of(self, lines: int) -> int:
        """The number of characters in the first `lines` lines."""
        if lines <= 0:
            return 0
        if lines >= self.n_lines:
            return self.n_chars
        block, chars, step = 0, 0, 1 << (len(self.lines) - 1).bit_length()
        while step:
            if block + step < len(self.lines) and self.lines[block + step] < lines:
                block += step
                lines -= int(self.lines[block])
                chars += int(self.chars[block])
            step >>= 1
        inside = self.data[block * BLOCK : (block + 1) * BLOCK]
        cut = np.flatnonzero(inside == NEW_LINE)[lines - 1] + 1
        return chars + int(np.count_nonzero(first_bytes(inside[:cut])))


def cut_lines(text: Column, first: Column, second: Column) -> Column:
    """Lines of each text, and the sizes of the parts before and between two cuts drawn from the numbers given."""

    @F.pandas_udf("n bigint, prefix_chars bigint, middle_chars bigint")
    def cut(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        found = []
        for text, a, b in zip(texts, first, second):
            tree = LineTree(text)
            start, end = sorted((a % (tree.n_lines + 1), b % (tree.n_lines + 1)))
            before = tree.end_of(start)
            found.append((tree.n_lines, before, tree.end_of(end) - before))
        return pd.DataFrame(found, columns=["n", "prefix_chars", "middle_chars"])

    return cut(text, first, second)


def check_marks(marks: Sequence[str]) -> None:
    """Raises an error unless the marks stay recognisable whatever text stands beside them."""
    for a in marks:
        for b in marks:
            if not a or (a != b and a in b) or any(a[-n:] == b[:n] for n in range(1, min(len(a), len(b)))) or marks.count(a) > 1:
                raise ValueError(f"marks must be different and must not overlap: {a!r}, {b!r}")


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50,
                   marks: Sequence[str] = MARKS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with n (lines), form, prefix_chars, middle_chars and output, in place of columns with these names.

    `percent` of the texts are rearranged: of these, `suffix_first_percent` get form
    "spm" (suffix, prefix, middle) and the others "psm" (prefix, suffix, middle), each
    part behind its mark. All else is "plain" and has null sizes: the output is the
    text. So are empty texts and those that contain a mark. A null text counts as an
    empty one. All draws follow from `seed` and the id, so repeated ids are cut alike;
    a null id counts as an empty string.
    """
    check_marks(marks)
    text, cuts, draws = (fresh_name(docs, name) for name in ("whole_text", "cuts", "draws"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")
    drawn = docs.withColumns({text: F.coalesce(text_col, F.lit("")), draws: F.array(*map(draw, range(4)))})
    cut = drawn.withColumn(cuts, cut_lines(F.col(text), F.get(draws, F.lit(0)), F.get(draws, F.lit(1))))
    marked = F.lit(False)
    for mark in marks:
        marked |= F.contains(text, F.lit(mark))
    plain = (F.col(text) == "") | marked | (F.get(draws, F.lit(2)) % 100 >= percent)
    form = F.when(plain, "plain").when(F.get(draws, F.lit(3)) % 100 < suffix_first_percent, "spm").otherwise("psm")
    before, between = F.col(cuts)["prefix_chars"], F.col(cuts)["middle_chars"]
    parts = [F.col(text).substr(F.lit(1), before), F.col(text).substr(before + between + 1, F.char_length(text)), F.col(text).substr(before + 1, between)]
    prefix, suffix, middle = (F.concat(F.lit(mark), part) for mark, part in zip(marks, parts))
    output = F.when(form == "plain", F.col(text)).when(form == "psm", F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle))
    new = {
        "n": F.col(cuts)["n"], "form": form, "prefix_chars": F.when(~plain, before), "middle_chars": F.when(~plain, between), "output": output,
    }
    return cut.select(*[c for c in docs.columns if c.lower() not in new], *[value.alias(name) for name, value in new.items()])


def restore_text(output: Column, form: Column, marks: Sequence[str] = MARKS) -> Column:
    """The text from which `fill_in_middle` made an output of the given form."""
    parts = F.split(output, "|".join(re.escape(mark) for mark in marks))
    part = lambda i: F.get(parts, F.lit(i))
    return F.when(form == "plain", output).when(form == "psm", F.concat(part(1), part(3), part(2))).otherwise(F.concat(part(2), part(3), part(1)))
