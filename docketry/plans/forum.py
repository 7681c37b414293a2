"""Forum jobs over ``comments``, ``submissions`` and ``polarity_labels``.

The scoring job samples comments by id hash before anything else, so the
deduplication, filters and parent join only see the sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.operators import labels as LB
from docketry.operators import select as S
from docketry.session import read_table, work_dir
from docketry.sources.files import read_label_csv


def comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comments")


def project_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.project_comments(comments(spark, tables_dir))


def exclude_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Repeated rows are identical, so filtering before the deduplication
    # shuffle gives the same rows and moves fewer of them.
    return S.project_comments(S.exclude_patterns(comments(spark, tables_dir)))


def sample_rows(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 3) -> DataFrame:
    # The sample depends only on the id, so it is drawn before deduplication.
    sampled = S.sample_rows(comments(spark, tables_dir), "id", fraction, seed)
    return S.project_comments(sampled)


def join_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.join_parents(exclude_patterns(spark, tables_dir), read_table(spark, tables_dir, "submissions"))


def prepared_comments(spark: SparkSession, tables_dir: str, fraction: float | None = 0.1, seed: int = 3) -> DataFrame:
    """Sampled (unless ``fraction`` is None), projected, filtered comments with their parents."""
    c = comments(spark, tables_dir)
    if fraction is not None:
        c = S.sample_rows(c, "id", fraction, seed)
    kept = S.project_comments(S.exclude_patterns(c))
    return S.join_parents(kept, read_table(spark, tables_dir, "submissions"))


def join_labels(spark: SparkSession, tables_dir: str, labels_csv: str | None = None) -> DataFrame:
    """Polarity marks with the comment text; ``labels_csv`` reads them from headerless CSV instead."""
    labels = read_label_csv(spark, labels_csv) if labels_csv else read_table(spark, tables_dir, "polarity_labels")
    return S.join_labels(labels, comments(spark, tables_dir))


def binarize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LB.binarize_labels(read_table(spark, tables_dir, "polarity_labels"))


def split_random(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.split_random(join_labels(spark, tables_dir).select("id")).select("id", "pos_split", "neg_split")


def approx_distinct_commenters_by_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per thread: comment count and distinct authors.

    A HyperLogLog sketch of 1% error misses by one author on small threads,
    which is more than 5% there.  A two-level count is exact at little extra
    cost: comments are counted per ``(thread, author)``, so even the megathread
    spreads over many tasks, and the per-thread sums are combined map-side
    before they meet.
    """
    c = comments(spark, tables_dir).dropDuplicates(["id"])
    by_author = c.groupBy(F.expr("substring(link_id, 4)").alias("link_id"), "author").agg(F.count(F.lit(1)).alias("n"))
    return by_author.groupBy("link_id").agg(
        F.sum("n").alias("n_comments"), F.count("author").cast("double").alias("approx_authors")
    )


# Expected-result SQL (DuckDB, tables as views under their names) for the jobs above.

PROJECTED_COMMENTS_SQL = """
SELECT id, body, created_utc, author_flair_text, score, substr(link_id, 4) AS link_id
FROM (SELECT DISTINCT id, body, created_utc, author_flair_text, score, link_id FROM comments)
"""

KEPT_COMMENTS_SQL = f"""
SELECT * FROM ({PROJECTED_COMMENTS_SQL})
WHERE body IS NOT NULL AND strpos(body, '/s') = 0 AND strpos(body, '&gt:') = 0
"""

SAMPLED_COMMENTS_SQL = f"""
SELECT * FROM ({PROJECTED_COMMENTS_SQL})
WHERE ('0x' || substr(md5('3:' || id), 1, 8))::UBIGINT / 4294967296.0 < 0.1
"""

PARENTED_COMMENTS_SQL = f"""
SELECT k.id, k.link_id, k.body, k.created_utc, k.author_flair_text, k.score,
       s.title AS submissions_title, s.score AS submission_score
FROM ({KEPT_COMMENTS_SQL}) k JOIN submissions s ON k.link_id = s.id
"""

LABELLED_COMMENTS_SQL = """
SELECT c.id, l._c3 AS polarity_text, c.body
FROM polarity_labels l JOIN (SELECT DISTINCT id, body FROM comments) c ON l._c0 = c.id
"""

COMMENT_SPLITS_SQL = f"""
SELECT id,
  CASE WHEN ('0x' || substr(md5('0:' || id), 1, 8))::UBIGINT / 4294967296.0 < 0.5 THEN 'train' ELSE 'test' END AS pos_split,
  CASE WHEN ('0x' || substr(md5('1:' || id), 1, 8))::UBIGINT / 4294967296.0 < 0.5 THEN 'train' ELSE 'test' END AS neg_split
FROM ({LABELLED_COMMENTS_SQL})
"""

BINARIZED_LABELS_SQL = """
SELECT id, polarity,
       CASE WHEN polarity = 1 THEN 1 ELSE 0 END AS pos,
       CASE WHEN polarity = -1 THEN 1 ELSE 0 END AS neg
FROM (
  SELECT _c0 AS id,
         CASE WHEN regexp_full_match(trim(_c3), '[+-]?[0-9]+') THEN TRY_CAST(trim(_c3) AS INTEGER) END AS polarity
  FROM polarity_labels
)
"""

COMMENTERS_BY_THREAD_SQL = """
SELECT substr(link_id, 4) AS link_id, count(*) AS n_comments, count(DISTINCT author)::DOUBLE AS approx_authors
FROM (SELECT DISTINCT id, link_id, author FROM comments)
GROUP BY substr(link_id, 4)
"""


def stage_label_csv(spark: SparkSession, csv_path: str, path: str | None = None) -> DataFrame:
    """Stage a headerless CSV of polarity marks as Parquet at ``path``, which must not exist yet, and read it back."""
    path = path or f"{work_dir(spark, 'label-marks')}/marks"
    read_label_csv(spark, csv_path).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
