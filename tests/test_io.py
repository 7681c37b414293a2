"""Round trips through the corpus, envelope, per-year and staging layouts."""

import json
import os

import pytest

from docketry.plans import labelling, linking
from docketry.session import read_table
from docketry.sources import corpus as CO
from docketry.sources import examples as E

# Made-up records for the test: odd text with newlines, tabs, quotes and Unicode.
ODD_TEXT = 'line one\nline "two"\ttab ‘quoted’ § $ 😀 — end'


def test_examples_round_trip_keeps_absent_labels_absent(spark, scratch):
    rows = [
        ("t0", "u0", ODD_TEXT, None, 0, 1, 0, 0, True),
        ("t1", "u1", "", "s", 1, None, None, None, None),
        ("t2", None, "x", "", 2, 0, 0, 1, True),
    ]
    df = spark.createDataFrame(
        rows, "title string, url string, opinion string, summary string, example_id long, "
              "affirmed int, reversed int, both int, labeled boolean")
    path = E.write_examples(df, os.path.join(scratch, "env"), dense=True)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.startswith("part-"))
    env = json.loads(text)
    assert [e["id"] for e in env["examples"]] == [0, 1, 2]
    assert "labeled" not in env["examples"][1] and "affirmed" not in env["examples"][1]
    back = E.read_examples(spark, path).orderBy("pos").collect()
    assert [r.example_id for r in back] == [0, 1, 2]
    assert back[0].opinion == ODD_TEXT and back[0].summary is None
    assert back[1].labeled is None and back[2].both == 1


def test_nested_corpus_round_trip(spark, tables, scratch):
    ops = read_table(spark, tables, "opinions")
    courts = read_table(spark, tables, "courts")
    path = CO.write_nested_corpus(ops, courts, os.path.join(scratch, "nested"))
    flat = CO.read_nested_corpus(spark, path).toPandas()
    first = {r.court_id: r.first_year for r in courts.collect()}
    src = ops.toPandas().sort_values(["year", "opinion_id"])
    assert len(flat) == len(src)
    for cid, g in src.groupby("court_id"):
        f = flat[flat.court_id == cid].sort_values("seq")
        assert list(f.seq) == list(range(len(f)))
        assert list(f.title) == list(g.title) and list(f.opinion) == list(g.opinion)
        assert list(f.group_pos) == [y - first[cid] for y in g.year]
    parsed = CO.parse_nested_corpus(spark, path).collect()
    assert len(parsed) == courts.count()
    assert CO.null_year_groups(CO.parse_nested_corpus(spark, path)).count() == 0


def test_null_year_group_is_reported_and_skipped(spark, scratch):
    folder = os.path.join(scratch, "court_id=7")
    os.makedirs(folder)
    rec = {"title": "a", "url": "u", "opinion": "o", "summary": None}
    with open(os.path.join(folder, "part-0.json"), "w") as f:
        json.dump([[rec], None, [], [rec, rec]], f, indent=4)
    parsed = CO.parse_nested_corpus(spark, scratch)
    assert [(r.court_id, r.group_pos) for r in CO.null_year_groups(parsed).collect()] == [(7, 1)]
    flat = CO.flatten_nested_corpus(parsed).orderBy("seq").collect()
    assert [(r.group_pos, r.item_pos, r.seq) for r in flat] == [(0, 0, 0), (3, 0, 1), (3, 1, 2)]


def test_parts_of_a_corpus_file_are_read_by_different_tasks(spark, tables, scratch):
    path = CO.write_nested_corpus(*(read_table(spark, tables, t) for t in ("opinions", "courts")), os.path.join(scratch, "c"))
    os.makedirs(os.path.join(path, "court_id=99"))
    with open(os.path.join(path, "court_id=99", "part-0.txt"), "w") as f:
        f.write('[\n[\n{"title":",a"}\n,{"title":"]"}\n]\n,null\n,[\n]\n,[\n{"title":"b"}\n]\n]\n')  # made up for the test
    whole = CO.parse_nested_corpus(spark, path)
    expected = sorted(map(repr, CO.flatten_nested_corpus(whole).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = CO.read_corpus_lines(spark, path)
        assert lines.select("_file").distinct().count() < spark.read.text(path).rdd.getNumPartitions()
        assert sorted(map(repr, CO.records_of_lines(lines).collect())) == expected
        assert sorted(map(repr, CO.year_lists_of_lines(lines).collect())) == sorted(map(repr, whole.collect()))
        assert [tuple(r) for r in lines.where("is_null").select("court_id", "group_pos").collect()] == [(99, 1)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_staging_refuses_an_existing_path(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    path = os.path.join(scratch, "staged")
    assert labelling.stage_parquet(df, path).count() == 1
    with pytest.raises(Exception):
        labelling.stage_parquet(df, path)
    assert spark.read.parquet(path).count() == 1


def test_label_csv_round_trip_is_positional(spark, tables, scratch):
    from docketry.sources import files

    labels = read_table(spark, tables, "polarity_labels")
    path = files.write_label_csv(labels, os.path.join(scratch, "labels_csv"))
    back = files.read_label_csv(spark, path)
    assert back.columns == ["_c0", "_c1", "_c2", "_c3"]
    assert sorted(map(repr, back.collect())) == sorted(map(repr, labels.collect()))


def test_staged_label_csv_keeps_odd_marks(spark, scratch):
    from docketry.plans import forum
    from docketry.sources import files

    # Made-up marks for the test: quotes, line breaks, backslashes, and every kind of empty field.
    rows = [
        ("a", "", None, " 1"), ("b,c", 'say "x"', "l1\nl2", ""), (None, None, None, None), ("", "", "", ""),
        ("back\\slash", '\\"', "r1\r\nr2", "\r"), ("#x", "é😀", "\t", " "), ("", "x", None, "1.0"), ("", "x", None, "1.0"),
    ]
    marks = spark.createDataFrame(rows, files.LABEL_CSV)
    csv = files.write_label_csv(marks, os.path.join(scratch, "csv"))
    staged = os.path.join(scratch, "staged")
    assert sorted(map(repr, map(tuple, forum.stage_label_csv(spark, csv, staged).collect()))) == sorted(map(repr, rows))
    with pytest.raises(Exception, match="already exists"):
        forum.stage_label_csv(spark, csv, staged)
    assert spark.read.parquet(staged).count() == len(rows)


def test_json_lines_with_declared_schema(spark, scratch):
    from pyspark.sql import types as T

    from docketry.sources import files

    path = os.path.join(scratch, "lines")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.json"), "w") as f:
        f.write('{"opinion": "a\\nb"}\n{"opinion": null}\n{}\n')
    schema = T.StructType([T.StructField("opinion", T.StringType()), T.StructField("summary", T.StringType())])
    rows = files.read_json_lines(spark, path, schema).collect()
    assert [(r.opinion, r.summary) for r in rows] == [("a\nb", None), (None, None), (None, None)]


def test_examples_round_trip_law(spark, tables, scratch):
    written = labelling.labelled_examples(spark, tables).drop("opinion_id").toPandas().sort_values("example_id")
    back = labelling.examples_round_trip(spark, tables, os.path.join(scratch, "rt")).toPandas().sort_values("pos")
    assert list(back.pos) == list(range(len(back)))
    assert list(back.example_id) == list(written.example_id)
    for c in ("title", "url", "opinion", "summary"):
        assert list(back[c]) == list(written[c])
    assert list(back.labeled.isna()) == list(written.labeled.isna())


def test_staging_keeps_both_sets(spark, tables, scratch):
    staged = labelling.stage_training_parquet(spark, tables, os.path.join(scratch, "stage")).toPandas()
    data = staged[staged.set == "data"]
    labels = staged[staged.set == "labels"]
    assert len(data) == len(labels) > 0
    assert data.labeled.isna().all() and data.affirmed.isna().all()
    assert labels.labeled.notna().any()


def test_damaged_files_are_errors(spark, scratch):
    from docketry.sources import corpus, examples

    for name, content in (("envelope", '{"examples": [{"id": 0}\n,'), ("corpus", '[[{"title": "a"')):
        os.makedirs(os.path.join(scratch, name))
        with open(os.path.join(scratch, name, "part-0.txt"), "w") as f:
            f.write(content)  # cut off on purpose
    with pytest.raises(Exception, match="(?i)malformed"):
        examples.read_examples(spark, os.path.join(scratch, "envelope")).collect()
    with pytest.raises(Exception, match="(?i)malformed"):
        corpus.parse_nested_corpus(spark, os.path.join(scratch, "corpus")).collect()


def test_linking_and_labelling_write_their_reports(spark, tables, scratch):
    linking.link_court_opinions(spark, tables, os.path.join(scratch, "links"))
    for name, expected in (("link_stats", linking.link_stats), ("corpus_audit", linking.corpus_audit)):
        assert spark.read.parquet(os.path.join(scratch, "links", name)).collect() == expected(spark, tables).collect()
    labelling.label_examples_from_end(spark, tables, os.path.join(scratch, "labels"))
    queue = spark.read.parquet(os.path.join(scratch, "labels", "queue")).orderBy("queue_pos").collect()
    ids = [row.example_id for row in queue]
    assert ids and ids == sorted(ids, reverse=True)
