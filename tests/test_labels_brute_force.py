"""Annotator labels, merge, conflicts and outcome rates against a pandas reading of the rules."""

import pytest

from docketry.plans import labelling as PLB
from docketry.plans import linking as PL
from docketry.session import read_table

CLASS = {"a": "affirmed", "r": "reversed", "b": "both"}


def brute_labels(ann, examples, who):
    a = ann.drop_duplicates()
    a = a[(a.annotator == who) & a.code.isin(list(CLASS))]
    a = a.sort_values(["attempt", "answered_at", "answer_id"]).drop_duplicates("opinion_id")
    code = dict(zip(a.opinion_id, a.code))
    return {e: code.get(o) for e, o in zip(examples.example_id, examples.opinion_id)}


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_outcome_rates_by_court(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    ops = read_table(spark, tables_dir, "opinions").select("opinion_id", "court_id", "year").toPandas()
    levels = dict(read_table(spark, tables_dir, "courts").select("court_id", "level").toPandas().values)
    labels = {r.example_id: r for r in PLB.combined_labels(spark, tables_dir).collect()}
    sides = PL.examples(spark, tables_dir).select("example_id", "opinion_id").toPandas().merge(ops, on="opinion_id")
    want = {}
    for (court, year), rows in sides.groupby(["court_id", "year"]):
        own = [labels[e] for e in rows.example_id]
        done = [r for r in own if r.labeled]
        rates = [sum(r[flag] for r in done) / len(done) if done else None for flag in ("affirmed", "reversed")]
        want[(court, levels[court], year)] = (len(own), len(done), *rates, len(done) / len(own))
    got = {tuple(r[:3]): tuple(r[3:]) for r in PLB.outcome_rates_by_court_level_year(spark, tables_dir).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_labelling_chain(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    ann = read_table(spark, tables_dir, "annotations").toPandas()
    ex = PL.label_examples(spark, tables_dir).select("example_id", "opinion_id").toPandas()
    prim = brute_labels(ann, ex, "reviewer_a")
    sec = brute_labels(ann, ex, "reviewer_b")

    def flags(code):
        if code is None:
            return (None, None, None, None)
        return tuple(int(code == c) for c in ("a", "r", "b")) + (True,)

    got_p = {r.example_id: (r.affirmed, r.reversed, r.both, r.labeled)
             for r in PLB.labelled_examples(spark, tables_dir, "reviewer_a").collect()}
    assert got_p == {e: flags(c) for e, c in prim.items()}
    merged = {e: (c if c is not None else sec[e]) for e, c in prim.items()}
    got_m = {r.example_id: (r.affirmed, r.reversed, r.both, r.labeled)
             for r in PLB.combined_labels(spark, tables_dir).collect()}
    assert got_m == {e: flags(c) for e, c in merged.items()}
    want_conf = {(e, CLASS[prim[e]], CLASS[sec[e]]) for e in prim
                 if prim[e] is not None and sec[e] is not None and prim[e] != sec[e]}
    got_conf = {tuple(r) for r in PLB.annotator_conflicts(spark, tables_dir).collect()}
    assert got_conf == want_conf

    ops = read_table(spark, tables_dir, "opinions").toPandas().set_index("opinion_id")
    courts = read_table(spark, tables_dir, "courts").toPandas().set_index("court_id")
    groups = {}
    for e, o in zip(ex.example_id, ex.opinion_id):
        key = (courts.loc[ops.loc[o, "court_id"], "jurisdiction"], int(ops.loc[o, "year"]))
        g = groups.setdefault(key, [0, 0, 0, 0, 0])
        g[0] += 1
        c = merged[e]
        if c is not None:
            g[1] += 1
            g[2 + "arb".index(c)] += 1
    got_rates = {(r.jurisdiction, r.year): (r.n_examples, r.n_labeled, r.affirmed, r.reversed, r.both, r.reversal_rate)
                 for r in PLB.outcome_rates_by_year(spark, tables_dir).collect()}
    want_rates = {k: (g[0], g[1], g[2], g[3], g[4], (g[3] / g[1]) if g[1] else None) for k, g in groups.items()}
    assert got_rates == want_rates
