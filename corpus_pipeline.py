"""Prepares the table `documents` for language-model training, stage by stage.

Every stage takes the session, the documents that its predecessor kept and the
folder with the other tables. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import bpe, decontamination, language_id, line_dedup, near_dedup
from ratewise.llm.columns import fresh_name
from ratewise.llm.pieces import tokenizer_path
from ratewise.session import cut_lineage


#: Closeness to the nearest language profile below which a text is in no learned language. Texts of one word in a
#: learned language reach 0.4; other languages with the same letters stay at about 0.25 and random letters below.
LEAST_CLOSENESS = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out texts that are null, hold no letter or are in none of the languages that `lang` names."""
    profiles = language_id.train_profiles(docs)
    name = fresh_name(docs, "found")
    found = docs.withColumn(name, language_id.identify_language(F.col("text"), profiles))
    known = (F.col(name)["lang_pred"] != language_id.UNKNOWN) & (F.col(name)["score"] >= LEAST_CLOSENESS)
    return found.filter(known).select(*docs.columns)


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines that stand on many sites out of the texts. Null and empty texts stay as they are."""
    return line_dedup.remove_widespread_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicate texts. Empty texts are copies of each other; null ones all stay."""
    return near_dedup.keep_first_of_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that share a passage with the benchmark. Null and empty texts share none."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.drop_contaminated(docs, benchmark)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every remaining document; none for a null or empty text."""
    return bpe.encode_texts(docs, tokenizer_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", remove_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table `documents`, writing each one's result before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
