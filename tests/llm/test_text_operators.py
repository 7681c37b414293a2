"""Text preparation against plain readings of its rules, on small rows made up for the tests."""

import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docketry.llm import contamination, languages, licenses, near_duplicates, packing, pages, quality, sharding, toxicity, urls

DRAW = random.Random(3)
WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "Re") for b in ("ne", "ru", "té") for c in ("", "s", "n", ",", ".")]


def prose(n):
    return " ".join(DRAW.choice(WORDS) for _ in range(n))


BASE = prose(60)
TEXTS = [
    None, "", " \n ", "one", "one two", BASE, BASE, BASE + " tail", BASE.upper(), BASE + " " + prose(8), prose(3000),
    "x " * 400, "a b c d e a b c d e f", prose(40) + "\n" + prose(5), "日本語 テスト ½", *[prose(30) for _ in range(8)],
]
BLANK = r"[^\x20\x09-\x0D]+"


def folded(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def documents(spark):
    """Odd rows under an extra column whose name clashes with those of results."""
    rows = [(i, t, "xx" if i % 2 else None, None if i % 3 else "s", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long")


def test_quality_counts(documents):
    got = {r.doc_id: r for r in quality.judge_quality(documents).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words = re.findall(BLANK, text or "")
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        repeated = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)} if len(runs) < 500 else None
        assert (got[i].n_words, got[i].word_chars) == (len(words), sum(map(len, words)))
        if repeated is not None:
            assert got[i].n_repeat_words == len(repeated)
            assert got[i].base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert quality.judge_quality(documents.limit(0)).count() == 0


def test_a_source_of_mostly_junk_does_not_set_its_own_limits(spark):
    # The junk is made up: words of symbols, and words in capitals.
    junk = [" ".join(DRAW.choice(("#$%&", "*|*", w)) for w in prose(40).split()) for _ in range(150)]
    junk += [prose(40).upper() for _ in range(150)]
    rows = [(t, "xx", "bad", False) for t in junk] + [(prose(40), "xx", s, True) for s in ("bad", "one", "two") for _ in range(250)]
    table = spark.createDataFrame(rows, "text string, lang string, source string, clean boolean")
    got = quality.judge_quality(table).collect()
    assert all(r.kept == r.clean for r in got)


def test_passages_are_found_at_their_place(spark, documents):
    items = [(1, BASE), (2, "one two"), (3, None), (4, "  "), (5, BASE)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in contamination.find_passages(documents, benchmark).collect()}
    assert got[5]["items"] == [1, 5] and got[5].contaminated and got[6]["items"] == [1, 5]
    assert got[4]["items"] == [2] and got[3]["items"] == [] and got[0].n_words == 0
    span = got[7].spans[0]
    assert TEXTS[7][span.start : span.end] == BASE.rstrip(".,")
    assert not any(r.n_hit for r in contamination.find_passages(documents, benchmark.limit(0)).collect())


@pytest.mark.parametrize("block_words", [contamination.BLOCK_WORDS, 40])
def test_passages_equal_a_search_of_all_windows(spark, documents, monkeypatch, block_words):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", block_words)
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    long = TEXTS[10].split()
    items = [(n, " ".join(long[at : at + size])) for n, (at, size) in enumerate([(0, 20), (20, 15), (30, 40), (500, 13), (900, 12), (2990, 10)])]
    items += [(20, BASE), (21, "one two"), (22, "x"), (23, "E F"), (24, prose(50)), (25, None), (None, BASE), (20, "日本語 テスト")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    patterns = {}
    for item, text in items:
        own = re.findall(pattern, folded(text))
        for k in range(max(1, len(own) - 12) if own and item is not None else 0):
            patterns.setdefault(tuple(own[k : k + 13]), set()).add(item)
    got = {r.doc_id: r for r in contamination.find_passages(documents, benchmark).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        own, hit, found = re.findall(pattern, folded(text)), set(), set()
        for k in range(len(own)):
            for size in {len(p) for p in patterns}:
                if tuple(own[k : k + size]) in patterns and k + size <= len(own):
                    hit |= set(range(k, k + size))
                    found |= patterns[tuple(own[k : k + size])]
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(own), len(hit), sorted(found))
        assert {w for s in got[i].spans for w in range(s.word, s.to_word)} == hit
        assert all(a.to_word < b.word for a, b in zip(got[i].spans, got[i].spans[1:]))
        for s in got[i].spans:
            assert re.findall(pattern, folded(text[s.start : s.end])) == own[s.word : s.to_word]
    assert contamination.find_passages(documents.limit(0), benchmark).count() == 0


def test_groups_equal_brute_force(documents):
    def shingles(text):
        words = re.findall(BLANK, folded(text))
        return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(map(tuple, [words] if words else []))

    sets, group = [shingles(t) for t in TEXTS], list(range(len(TEXTS)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    smallest = {g: min(i for i, h in enumerate(group) if h == g) for g in group}
    got = {r.doc_id: r for r in near_duplicates.group_near_duplicates(documents, shingle_words=2).collect()}
    for i, g in enumerate(group):
        assert (got[i].n_shingles, got[i].component_id, got[i].kept) == (len(sets[i]), smallest[g], smallest[g] == i)


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 3])
def test_all_groups_that_share_one_bucket_are_found(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    monkeypatch.setattr(near_duplicates, "BANDS", 1)
    monkeypatch.setattr(near_duplicates, "ROWS", 1)
    bucket, texts = near_duplicates.sketches(2), []
    while not texts or len(set(map(str, bucket(pa.array(texts))[2]))) > 1:
        passage = prose(60)
        texts = [text + end for text in (f"{passage} {prose(25)}" for _ in range(5)) for end in ("", " tail")]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.group_near_duplicates(table, shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(10)}


def test_a_large_bucket_is_parted_without_losing_similar_sets(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    # 600 made-up sets with a third of their shingles in common; every tenth has a near copy.
    common, sets = [DRAW.getrandbits(62) for _ in range(20)], []
    for i in range(600):
        own = common + [DRAW.getrandbits(62) for _ in range(40)]
        sets += [own] if i % 10 else [own, own[:-3] + [DRAW.getrandbits(62)]]
    rows = [(i, sorted(s)) for i, s in enumerate(sets)]
    table = spark.createDataFrame(rows, "set_id long, shingles array<long>")
    members = table.select(F.lit(1).cast("long").alias("bucket"), "set_id", F.size("shingles").cast("long").alias("n_shingles"), F.col("set_id").alias("component"))
    met = {}
    for r in near_duplicates._parted(members, table).collect():
        met.setdefault(r.bucket, set()).add(r.set_id)
    pairs = {pair for group in met.values() for pair in combinations(sorted(group), 2)}
    similar = {(a, b) for a, b in combinations(range(len(sets)), 2) if len({*sets[a]} & {*sets[b]}) >= 0.8 * len({*sets[a]} | {*sets[b]})}
    assert len(similar) == 60 and similar <= pairs
    assert len(pairs) < 2 * len(sets)


def test_one_row_of_repeated_documents_stays(documents):
    twice = documents.where("doc_id in (1, 5, 6, 10)").unionByName(documents.where("doc_id in (5, 10)"))
    left = near_duplicates.drop_near_duplicates(twice)
    assert left.columns == documents.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 5, 10]


def test_packing_keeps_every_token(documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(documents, path, end_id=2, sequence=512).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.token_ids for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 512


def test_word_memory_equals_whole_text_tokenizing():
    odd = [
        "\u0130stanbul X", "ΑΣ ΟΔΟΣ", "it's DON'T, 'super 'sa x's!", "a\tb\x01c", "<|ENDOFTEXT|> x", "École É, é…, …,", "a1b22 3.14%",
        "\u1112\u1161\u11ab k\u212a", "日本語、テスト½", "", "  ", "x" * 3000, "ab\u0301, _a_b", "ǅ ß ẞ ŉ",
    ]
    vocabulary = packing.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for texts in (odd, odd[::-1], [""], [*odd, "q <|endoftext|>z"]):
        for text, ids in zip(texts, vocabulary(pa.array(texts), 2), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == [*vocabulary.tokenizer.encode(text, add_special_tokens=False).ids, 2]


def test_best_fit_takes_the_tightest_sequence():
    lengths = np.array([DRAW.randint(1, 100) for _ in range(500)])
    into, _ = packing.best_fit(lengths, 100)
    room, expected = [], {}
    for piece in np.argsort(-lengths, kind="stable"):
        fitting = [(r, i) for i, r in enumerate(room) if r >= lengths[piece]]
        at = min(fitting)[1] if fitting else len(room)
        room += [] if fitting else [100]
        room[at] -= lengths[piece]
        expected[piece] = room[at]
    assert into.max() + 1 == len(room)
    assert sorted(np.bincount(into, lengths)) == sorted(100 - r for r in room)


def test_languages_and_rejection(spark):
    one, two = ["kana mori tako neko sushi"] * 30, ["strength wright through thing which"] * 30
    rows = [(t, "ja") for t in one] + [(t, "en") for t in two] + [(None, "en"), ("x", None)]
    models = languages.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    some = spark.createDataFrame([("Mori, neko!",), ("THROUGH things",), ("12 !",), (None,), ("ЖЖЩЪ ЫЭЮЯ ЩЩЪЫ",)], "text string")
    got = languages.identify_languages(some, models).collect()
    assert [r.lang_pred for r in got][:4] == ["ja", "en", "und", "und"]
    assert [r.lang_rejected for r in got] == [False, False, True, True, True]
    nobody = languages.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in languages.identify_languages(some, nobody).collect()} == {"und"}


def test_rare_letter_groups_of_many_languages_count(spark):
    rows = [("".join(chr(DRAW.randint(0x4E00, 0x9FA5)) for _ in range(50)), f"l{i:03}") for i in range(700)]
    table = spark.createDataFrame(rows, "text string, lang string")
    got = languages.identify_languages(table, languages.fit_languages(table)).collect()
    assert all(r.lang_pred == r.lang and not r.lang_rejected for r in got)


def test_toxic_words_are_learned(spark):
    # "grobnik" stands for an insult.
    bad = spark.createDataFrame([(prose(30) + " grobnik " + prose(5),) for _ in range(60)], "text string")
    mixed = spark.createDataFrame([(prose(40),) for _ in range(270)], "text string").union(bad.limit(30))
    model = toxicity.fit_toxicity(bad, mixed, prior=0.1)
    some = spark.createDataFrame([(prose(900) + " Grobnik!",), (prose(900),), (None,), ("",)], "text string")
    assert [r.toxic_pred for r in toxicity.score_toxicity(some, model).collect()] == [1, 0, 0, 0]


def test_shards_are_even_and_few_rows_move(spark):
    rows = spark.range(20_003).select(F.when(F.col("id") < 19_000, F.col("id")).otherwise(-1).alias("key"), "id")
    got = sharding.assign_shards(rows, "key", 8).toPandas()
    sizes = got.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    more = sharding.assign_shards(rows.where("key >= 0"), "key", 9, 0.2).toPandas().set_index("id").shard
    fewer = sharding.assign_shards(rows.where("key >= 0"), "key", 8, 0.2).toPandas().set_index("id").shard
    assert (more != fewer.loc[more.index]).mean() < 0.2


def test_url_rules_and_models(spark):
    rules = [urls.Rule("block", "bad.test", "/"), urls.Rule("allow", "good.bad.test", "/ok/"), urls.Rule("allow", "fine.test", "/")]
    rows = [f"http://a.bad.test/casino/{i}" for i in range(60)] + [f"https://fine.test/library/{i}" for i in range(60)]
    rows += ["HTTP://X.GOOD.bad.test/ok/1?q", "http://other.test/casino/7", "http://other.test/library/7", None, "", "no scheme", "http://bad.test"]
    table = spark.createDataFrame([(i, u) for i, u in enumerate(rows)], "verdict long, url string")
    got = {r.url: r for r in urls.judge_urls(table, rules).collect()}
    own = got["HTTP://X.GOOD.bad.test/ok/1?q"]
    assert (own.host, own.path, own.rule, own.verdict) == ("x.good.bad.test", "/ok/1", "good.bad.test/ok/", "allow")
    assert got["http://other.test/casino/7"].verdict == "block" and got["http://other.test/library/7"].verdict == "allow"
    assert (got[None].host, got[None].path, got[None].verdict) == ("", "", "block")
    assert got["http://bad.test"].rule is None


def test_licenses_are_inherited_from_the_nearest_directory(spark):
    rows = [
        ("LICENSE", "Released under the MIT License."), ("a/LICENSE.txt", "x\nLicensed under the Apache License, Version 2.0."),
        ("a/b/one.py", "code"), ("a/two.py", "This work is licensed under the GNU General Public License, version 3."),
        ("c/three.py", None), ("four.py", "driving licence lost"), (None, "text"),
    ]
    got = {r.path: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert (got["a/b/one.py"].license, got["a/b/one.py"].inherited_from) == ("Apache-2.0", "a")
    assert got["a/two.py"].license == "GPL-3.0" and got["c/three.py"].license == "MIT" and got["four.py"].license == "MIT"
    assert got[None].license is None and len(got) == len(rows)


def test_main_text_without_the_parts_around_it():
    extract = pages.TextExtractor([])
    page = (
        "<body><div class=menu><a href=/>Home</a></div><article><h1>A &amp; B</h1><p>First <b>bo</b>ld\n line, which goes on."
        "<p>Second.<script>'</p>'</script><div class='comments'><p>Nice one, thanks.</p></div></article><footer>End</footer>"
    )
    texts = extract(pa.array([page, "", "<<>></p><"]))[0]
    assert texts[0] == "A & B First bold line, which goes on. Second." and texts[1] == ""


def test_main_text_outside_any_block():
    one, two = (f"{prose(40)}. {prose(30)}." for _ in range(2))
    bare = [one, f"{one}<br><br>{two}", f"<b>{one}</b> <i>{two}</i>", f"{one}<div class=menu><ul><li><a href=/>Home</a></ul></div>{two}"]
    texts = pages.TextExtractor([])(pa.array(bare))[0]
    assert texts == [one, f"{one} {two}", f"{one} {two}", f"{one} {two}"]
