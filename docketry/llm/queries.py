"""The text-preparation jobs over stored tables: each reads whole tables and returns one row per item."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm import (
    contamination,
    languages,
    likelihood,
    near_duplicates,
    packing,
    pages,
    quality,
    sharding,
    toxicity,
    urls,
    vector_codes,
)
from docketry.session import read_table

URL_RULES = [
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
]


def _held_out() -> Column:
    """Whether a document is kept from training: a quarter of them, by a checksum of their ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts they were judged by."""
    documents = read_table(spark, tables_dir, "documents")
    return quality.judge_quality(documents, carry=["doc_id"])


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items (as a digest of their ids)."""
    found = contamination.find_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), carry=["doc_id"]
    )
    ids = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        "contaminated",
    )


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its token ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), path, end_id=2, carry=["doc_id"])
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group to keep."""
    return near_duplicates.group_near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by models of the labelled languages of the documents not held out."""
    documents = read_table(spark, tables_dir, "documents")
    models = languages.fit_languages(documents.where(~_held_out()))
    found = languages.identify_languages(documents, models, carry=["doc_id"])
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "cross_entropy", "lang_rejected")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from toxic and unlabelled documents not held out."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~_held_out())
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    open_documents = documents.where(~_held_out())
    # Ids alone meet the labels, and only the few drawn to train on fetch their texts, so no text is shuffled.
    toxic_ids = open_documents.select("doc_id").join(labels.where("toxic = 1"), "doc_id", "left_semi").distinct()
    drawn = F.broadcast(toxicity.drawn_ids(toxic_ids, "doc_id"))
    model = toxicity.fit_toxicity(open_documents.join(drawn, "doc_id", "left_semi"), open_documents, prior)
    scored = toxicity.score_toxicity(documents, model, carry=["doc_id"])
    return scored.select("doc_id", _held_out().alias("held_out"), "score", F.col("toxic_pred").alias("predicted"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of documents whose row counts differ by one at most, and each document's place there."""
    content = F.col("text").cast("binary")
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(content, F.lit(b""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return sharding.assign_shards(documents, "doc_id", 8).withColumn("grown_shard", F.lit(None).cast("int"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    addresses = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return urls.judge_urls(addresses, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "url_score")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page and its length in characters."""
    stored = read_table(spark, tables_dir, "pages")
    found = pages.extract_main_text(stored, pages.fit_extractor(stored), carry=["page_id", "url"])
    text = F.col("main_text").alias("text")
    return found.select("page_id", "url", text, F.length("main_text").cast("long").alias("n_chars"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document is under a model of the documents not held out, a fifth of which are."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scored = likelihood.score_texts(documents, likelihood.fit_language_model(documents.where(~held_out)), carry=["doc_id"])
    columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scored.select("doc_id", held_out.alias("held_out"), *columns)


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding as eight code numbers, with the error that this makes for it and for its label."""
    return vector_codes.compress_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", label="label")
