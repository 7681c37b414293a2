"""From raw documents to packed training sequences, in stages that each write what they keep."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm.contamination import find_passages
from docketry.llm.languages import fit_languages, identify_languages
from docketry.llm.near_duplicates import drop_near_duplicates
from docketry.llm.packing import pack_documents
from docketry.llm.quality import judge_quality
from docketry.llm.storage import stored
from docketry.session import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def _where(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], passes: Column) -> DataFrame:
    """The rows of ``docs`` that pass, with just their own columns, whatever these are called."""
    read = docs.select(F.struct("*").alias("_document"), "text", "lang", "source")
    return judge(read).where(passes).select("_document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents outside the normal range of their language and source."""
    return _where(docs, lambda read: judge_quality(read, carry=["_document"]), F.col("kept"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the languages that the corpus is labelled with."""
    models = fit_languages(docs)
    return _where(
        docs, lambda read: identify_languages(read, models, carry=["_document"]), ~F.col("lang_rejected")
    )


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _where(docs, lambda read: find_passages(read, benchmark, carry=["_document"]), ~F.col("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(docs, path, END_OF_DOCUMENT, carry=["doc_id"])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
