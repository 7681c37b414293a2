"""Merging the corpus files of repeated scraper runs, against a plain reading of the stored files."""

import json
import os
from datetime import datetime

import pytest
from docketry.sources import saved_files as SF


@pytest.mark.parametrize(
    "content",
    [None, "", "null", "{}", "[1]", "[[]] []", "[[{]", "[[null]]", "[NaN]", '[[{"title": 5}]]', '[[{"url": []}]]', "[" * 100_000],
)
def test_damaged_content(content):
    assert SF.year_lists(content) is None


def test_sound_content():
    assert SF.year_lists(" [ ] ") == []
    none = dict.fromkeys(SF.FIELDS)
    assert SF.year_lists('[null, [], [{"url": "u", "other": [1.5]}, {}]]') == [None, [], [{**none, "url": "u"}, none]]
    assert SF.year_lists('[[{"title": "half \\ud800", "n": ' + "9" * 5000 + "}]]")[0][0]["title"] == "half ?"


def test_best_record_wins(spark):
    def file(*records):
        return json.dumps([None, list(records)])

    early, late = datetime(2020, 1, 1), datetime(2020, 1, 2)
    # Made-up saved files: the latest page failed, and one file repeats a case.
    rows = [
        (1, 7, early, file({"url": "a", "opinion": "old"}, {"url": "b", "opinion": "first"}, {"url": "b", "opinion": "last"})),
        (2, 7, late, file({"url": "a", "opinion": ""}, {"title": "no url"})),
        (3, 7, early, file({"url": "b", "opinion": None}, {"url": "c"})),
        (4, 7, late, "[[{"),
        (5, 8, late, file({"url": "a", "opinion": "elsewhere"})),
    ]
    parsed = SF.parse_saved_files(
        spark.createDataFrame(rows, "file_id long, court_id int, saved_at timestamp, content string")
    )
    found = {(r.court_id, r.url): (r.opinion, r.file_id, r.n_files) for r in SF.current_records(parsed).collect()}
    assert found == {
        (7, "a"): ("old", 1, 2), (7, "b"): ("last", 1, 2), (7, "c"): (None, 3, 1), (8, "a"): ("elsewhere", 5, 1),
    }
    courts = spark.createDataFrame([(7, 2000)], "court_id int, first_year int")
    years = sorted(SF.null_years(parsed, courts).collect())
    assert [tuple(r) for r in years] == [(1, 7, 0, 2000), (2, 7, 0, 2000), (3, 7, 0, 2000), (5, 8, 0, None)]
