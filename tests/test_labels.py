"""Answers, queues and the label merge."""

import datetime

from docketry.operators import labels as LB
from docketry.plans import labelling as PLB

T0 = datetime.datetime(2020, 1, 1)


def _answers(spark, rows):
    return spark.createDataFrame(
        [(i, who, oid, att, code, T0 + datetime.timedelta(minutes=i)) for i, (who, oid, att, code) in enumerate(rows)],
        "answer_id long, annotator string, opinion_id long, attempt int, code string, answered_at timestamp",
    )


def _examples(spark, n):
    return spark.createDataFrame([(i, 100 + i, f"t{i}") for i in range(n)], "example_id long, opinion_id long, title string")


def test_first_valid_answer_wins(spark):
    ans = _answers(spark, [("reviewer_a", 100, 1, "A"), ("reviewer_a", 100, 2, "x"), ("reviewer_a", 100, 3, "r"),
                           ("reviewer_a", 100, 4, "a"), ("reviewer_a", 101, 1, " a"), ("reviewer_a", 101, 2, None),
                           ("reviewer_b", 102, 1, "b"), ("reviewer_a", 999, 1, "a")])
    got = {r.example_id: (r.affirmed, r.reversed, r.both, r.labeled)
           for r in LB.apply_annotations(_examples(spark, 3), ans, "reviewer_a").collect()}
    assert got == {0: (0, 1, 0, True), 1: (None, None, None, None), 2: (None, None, None, None)}


def test_late_arriving_lower_attempt_still_wins(spark):
    ans = _answers(spark, [("reviewer_a", 100, 2, "a"), ("reviewer_a", 100, 1, "b")])
    r = LB.apply_annotations(_examples(spark, 1), ans, "reviewer_a").first()
    assert (r.affirmed, r.reversed, r.both) == (0, 0, 1)


def test_stored_labels_are_kept_and_rerun_changes_nothing(spark):
    ex = _examples(spark, 2)
    first = LB.apply_annotations(ex, _answers(spark, [("reviewer_a", 100, 1, "a")]), "reviewer_a")
    later = _answers(spark, [("reviewer_a", 100, 1, "r"), ("reviewer_a", 101, 1, "b")])
    second = LB.apply_annotations(ex, later, "reviewer_a", stored=first)
    got = {r.example_id: (r.affirmed, r.reversed, r.both) for r in second.collect()}
    assert got == {0: (1, 0, 0), 1: (0, 0, 1)}
    again = LB.apply_annotations(ex, later, "reviewer_a", stored=second)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, second.collect()))


def test_merge_golden(spark):
    cols = "example_id long, title string, affirmed int, reversed int, both int, labeled boolean"
    primary = spark.createDataFrame(
        [(0, "a", 1, 0, 0, True), (1, "b", None, None, None, None), (2, "c", None, None, None, None),
         (3, "d", None, None, None, None)], cols)
    secondary = spark.createDataFrame(
        [(0, "a", 0, 1, 0, True), (1, "b", 0, 1, 0, True), (2, "c", 0, 0, 1, True), (4, "e", 1, 0, 0, True)], cols)
    merged = LB.merge_labels(primary, secondary)
    got = {r.example_id: (r.affirmed, r.reversed, r.both, r.labeled) for r in merged.collect()}
    assert got == {0: (1, 0, 0, True), 1: (0, 1, 0, True), 2: (0, 0, 1, True), 3: (None, None, None, None)}
    assert [r.title for r in LB.missing_labels(merged).collect()] == ["d"]
    t = LB.label_totals(merged).first()
    assert (t.affirmed, t.reversed, t.both) == (1, 1, 1)
    again = LB.merge_labels(merged, secondary)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_binarize(spark):
    df = spark.createDataFrame([("a", "1"), ("b", "-1"), ("c", "0"), ("d", None), ("e", " 1"), ("f", "1.0"),
                                ("g", "neutral"), ("h", ""), ("i", "99999999999")], "_c0 string, _c3 string")
    got = {r.id: (r.polarity, r.pos, r.neg) for r in LB.binarize_labels(df).collect()}
    assert got == {"a": (1, 1, 0), "b": (-1, 0, 1), "c": (0, 0, 0), "d": (None, 0, 0), "e": (1, 1, 0),
                   "f": (None, 0, 0), "g": (None, 0, 0), "h": (None, 0, 0), "i": (None, 0, 0)}


def test_queue_plus_labelled_is_everything(spark, tables):
    done = PLB.labelled_examples(spark, tables).toPandas()
    for reverse in (False, True):
        q = PLB.label_queue(spark, tables, reverse=reverse).toPandas().sort_values("queue_pos")
        assert list(q.queue_pos) == list(range(len(q)))
        ids = list(q.example_id)
        assert ids == sorted(ids, reverse=reverse)
        labelled = set(done[done.labeled.notna()].example_id)
        assert set(ids) | labelled == set(done.example_id)
        assert not set(ids) & labelled


def test_combined_never_changes_primary_labels(spark, tables):
    primary = PLB.labelled_examples(spark, tables).toPandas().set_index("example_id")
    merged = PLB.combined_labels(spark, tables).toPandas().set_index("example_id")
    assert len(merged) == len(primary)
    lab = primary[primary.labeled.notna()]
    for c in ("affirmed", "reversed", "both"):
        assert (merged.loc[lab.index, c] == lab[c]).all()
    assert merged.labeled.notna().sum() >= primary.labeled.notna().sum()
