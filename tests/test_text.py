"""The sanitizer: golden cases and a brute-force Python reading of its rules over whole tables."""

import re

import pytest
from docketry.operators import text as X
from docketry.session import read_table

GOLDEN = [
    ["The Court affirmed.", "the court affirmed .", "the court affirmed", "the_court court_affirmed", "the_court_affirmed"],
    ["We affirm, in part (see below)!", "we affirm , in part see below !", "we affirm in part see below",
     "we_affirm in_part part_see see_below", "in_part_see part_see_below"],
    ["see http://example.com/a for more", "see  for more", "see for more", "for_more", ""],
    ["the court’s ‘well-known’ rule", "the court's well-known rule", "the court's well-known rule",
     "the_court's court's_well-known well-known_rule", "the_court's_well-known court's_well-known_rule"],
    ["§ 1983 costs $1,000.50", "1983 costs 1,000.50", "1983 costs 1,000.50", "1983_costs costs_1,000.50",
     "1983_costs_1,000.50"],
    ["U.S. v. Doe...", "u.s . v . doe . . .", "u.s v doe", "", ""],
    ["a --\n\tb", "a b", "a b", "a_b", ""],
    ["_x_ a_b", "x a_b", "x a_b", "x_a_b", ""],
    ["Held:affirmed", "", "", "", ""],
    ["***", "", "", "", ""],
    ["", "", "", "", ""],
]

# The liberal URL pattern in its original backtracking form, for Python's re.
URL = re.compile(
    r"""(?i)\b((?:[a-z][\w-]+:(?:/{1,3}|[a-z0-9%])|www\d{0,3}[.]|[a-z0-9.\-]+[.][a-z]{2,4}/)"""
    r"""(?:[^\s()<>\[\]]+|\(([^\s()<>\[\]]+|(\([^\s()<>\[\]]+\)))*\))+"""
    r"""(?:\(([^\s()<>\[\]]+|(\([^\s()<>\[\]]+\)))*\)|[^\s`!(){};:'".,<>?\[\]]))"""
)
KEPT = set(".!?,;:")


def brute_tokens(text):
    text = re.sub(r"\s+", " ", text)
    text = URL.sub("", text)
    text = text.replace("‘", "'").replace("’", "'")
    out = []
    for piece in text.split(" "):
        head, tail = [], []
        while len(piece) > 1 and not piece[0].isalnum():
            head.append(piece[0])
            piece = piece[1:]
        while len(piece) > 1 and not piece[-1].isalnum():
            tail.insert(0, piece[-1])
            piece = piece[:-1]
        out += head + [piece] + tail
    out = [t for t in out if not (len(t) == 1 and not t.isalnum() and t not in KEPT)]
    return [t.lower() for t in out]


def brute_renderings(text):
    toks = brute_tokens(text)
    word = [t[:1].isalnum() for t in toks]
    uni = [t for t, w in zip(toks, word) if w]
    bi = [f"{toks[i]}_{toks[i + 1]}" for i in range(len(toks) - 1) if word[i] and word[i + 1]]
    tri = [f"{toks[i]}_{toks[i + 1]}_{toks[i + 2]}" for i in range(len(toks) - 2)
           if word[i] and word[i + 1] and word[i + 2]]
    return " ".join(toks).strip(), uni, bi, tri


def test_golden_renderings(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(GOLDEN)], "id int, opinion string")
    got = {r.id: r for r in X.sanitize_corpus(df, ["opinion"]).collect()}
    for i, case in enumerate(GOLDEN):
        r = got[i]
        assert [r.opinion, r.opinion_unigrams, r.opinion_bigrams, r.opinion_trigrams] == case[1:], case[0]
        p, u, b, t = brute_renderings(case[0])
        assert [p, " ".join(u), " ".join(b), " ".join(t)] == case[1:], case[0]


def test_null_and_empty(spark):
    df = spark.createDataFrame([(1, None), (2, "")], "opinion_id int, opinion string")
    tok = {r.opinion_id: r for r in X.tokenize_corpus(df).collect()}
    assert tok[1].tokens is None and tok[1].parsed_text is None
    assert tok[2].tokens == [] and tok[2].parsed_text == ""
    uni = {r.opinion_id: r for r in X.corpus_unigrams(df).collect()}
    assert uni[1].unigrams is None and uni[2].unigrams == [] and uni[2].unigram_text == ""
    ren = {r.opinion_id: r.renderings for r in X.distinct_renderings(df).collect()}
    assert ren == {1: None, 2: [""]}


def test_clean_examples(spark):
    cases = {
        "see http://a.test/x for": "see  for",
        "Held:affirmed": "",
        "bare example.test stays": "bare example.test stays",
        "tab\tand　ideographic nbsp\x1cfs": "tab and ideographic nbsp fs",
        "www.a.test/b(c)... end": "... end",
        "http://a.test/x.,;": ".,;",
        "url (http://a.test/p_(q)) done": "url () done",
    }
    df = spark.createDataFrame([(i, k) for i, k in enumerate(cases)], "opinion_id int, opinion string")
    got = {r.opinion_id: r.clean for r in X.clean_corpus(df).collect()}
    for i, (text, want) in enumerate(cases.items()):
        assert got[i] == want, text
        py = URL.sub("", re.sub(r"\s+", " ", text)).replace("‘", "'").replace("’", "'")
        assert py == want, text


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
@pytest.mark.parametrize("table,col,key", [("opinions", "opinion", "opinion_id"), ("opinions", "summary", "opinion_id"),
                                           ("comments", "body", "id")])
def test_whole_table_matches_brute_force(spark, request, which, table, col, key):
    tables_dir = request.getfixturevalue(which)
    df = read_table(spark, tables_dir, table).select(key, col).dropDuplicates([key])
    out = X.sanitize_corpus(df, [col]).collect()
    texts = {r[key]: r[col] for r in df.collect()}
    bad = []
    for r in out:
        src = texts[r[key]]
        if src is None:
            assert r[col] is None
            continue
        p, u, b, t = brute_renderings(src)
        got = (r[col], r[f"{col}_unigrams"], r[f"{col}_bigrams"], r[f"{col}_trigrams"])
        if got != (p, " ".join(u), " ".join(b), " ".join(t)):
            bad.append(r[key])
    assert not bad, bad[:5]


def test_ngrams_never_bridge_punctuation_or_urls(spark):
    df = spark.createDataFrame([(1, "a b. c d http://x.test/y e f")], "opinion_id int, opinion string")
    r = X.corpus_ngrams(df).first()
    assert r.bigrams == ["a_b", "c_d", "e_f"]
    assert r.trigrams == []


def test_plan_has_no_python(spark):
    df = spark.createDataFrame([(1, "x")], "opinion_id int, opinion string")
    plan = X.sanitize_corpus(df, ["opinion"])._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
