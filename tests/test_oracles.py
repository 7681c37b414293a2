"""Library jobs against their DuckDB expected-result SQL."""

import pytest

from docketry.plans import clustering, crawl, forum, labelling, linking
from tests.oracle import assert_same

CASES = {
    "project_comments": (forum.project_comments, forum.PROJECTED_COMMENTS_SQL),
    "exclude_patterns": (forum.exclude_patterns, forum.KEPT_COMMENTS_SQL),
    "sample_rows": (forum.sample_rows, forum.SAMPLED_COMMENTS_SQL),
    "join_parents": (forum.join_parents, forum.PARENTED_COMMENTS_SQL),
    "join_labels": (forum.join_labels, forum.LABELLED_COMMENTS_SQL),
    "split_random": (forum.split_random, forum.COMMENT_SPLITS_SQL),
    "binarize_labels": (forum.binarize_labels, forum.BINARIZED_LABELS_SQL),
    "approx_distinct_commenters_by_parent": (forum.approx_distinct_commenters_by_parent,
                                             forum.COMMENTERS_BY_THREAD_SQL),
    "split_every_nth": (clustering.split_every_nth, clustering.SUPREME_SPLIT_SQL),
    "annotation_progress": (labelling.annotation_progress, labelling.ANNOTATOR_PROGRESS_SQL),
    "latest_page_fetches": (crawl.latest_page_fetches, crawl.LATEST_FETCHES_SQL),
    "corpus_audit": (linking.corpus_audit, linking.CORPUS_AUDIT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_job_matches_expected_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_same(job(spark, tables_dir), tables_dir, sql)
