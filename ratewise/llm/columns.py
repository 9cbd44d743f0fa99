"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame


def fresh_name(df: DataFrame, wanted: str) -> str:
    """`wanted`, with underscores added until no column of `df` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
