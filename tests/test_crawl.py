"""Crawl jobs on a small made-up site: two years, a looping listing chain, failed and missing pages."""

import datetime

import pytest
from pyspark.sql import functions as F

from docketry.functions import html as H
from docketry.operators import crawl as CR
from docketry.sources import pages as PG

B = "https://caselaw.example.test"
T0 = datetime.datetime(2019, 7, 1)

# Made-up pages for the test.
INDEX = (
    '<html><body><ul class="nav"><li><a href="/about">About</a></li></ul>'
    '<ul class="list-columns list-columns-three list-no-styles"><li><a href="/cases/x/2019/">2019</a></li>'
    f'<li><a href="{B}/cases/x/2020/">2020</a></li></ul><p>Archive<br></body></html>'
)
Y2019_P1 = (
    '<html><body><div class="row"><a class="case-name" href="/cases/x/2019/c1.html"> Alpha v. Beta &amp; Co.</a></div>'
    '<div class="row"><a class="case-name featured" href="/cases/x/2019/c2.html"> In re Gamma</a></div>'
    '<div class="row"><a class="case-name" href="/cases/x/2019/c3.html"> Delta v. Epsilon</a></div>'
    '<span class="next pagination page"><a href="/cases/x/2019/?page=2">Next</a></span></body></html>'
)
Y2019_P2 = (
    '<html><body><a class="case-name" href="/cases/x/2019/c4.html"> Zeta v. Eta</a>'
    '<span class="next pagination page"><a href="/cases/x/2019/">Next</a></span></body></html>'
)
Y2020 = (
    '<html><body><a class="case-name" href="/cases/x/2020/c9.html"> Theta v. Iota</a>'
    '<span class="pagination"><a href="/nowhere">not next</a></span>'
    '<span class="next pagination page"><a href="/cases/x/2020/?page=2">Next</a></span></body></html>'
)
CASE1 = (
    "<html><head><script>var a='</p>';</script><style>p{}</style></head><body>"
    '<div id="diminished-text"><b>Summary</b> short &amp; sweet</div>'
    "<div class='opinion'><noframes><p>First.</p><p>It is <i>so</i> ordered.</noframes></div><!-- footer --></body></html>"
)
CASE3_OLD = "<html><body><noframes>old text</noframes></body></html>"
CASE3_NEW = "<html><body><noframes>new text</noframes></body></html>"
CASE4 = "<html><body><div id='opinion'>no frame here</div></body></html>"

PAGES = [
    (1, f"{B}/cases/x/", 0, 200, INDEX),
    (2, f"{B}/cases/x/2019/", 1, 200, Y2019_P1),
    (3, f"{B}/cases/x/2019/?page=2", 2, 200, Y2019_P2),
    (4, f"{B}/cases/x/2020/", 3, 200, Y2020),
    (5, f"{B}/cases/x/2019/c1.html", 4, 200, CASE1),
    (6, f"{B}/cases/x/2019/c3.html", 5, 200, CASE3_OLD),
    (7, f"{B}/cases/x/2019/c3.html", 9, 200, CASE3_NEW),
    (8, f"{B}/cases/x/2019/c3.html", 12, 503, None),
    (9, f"{B}/cases/x/2019/c4.html", 6, 200, CASE4),
    (10, f"{B}/cases/x/2020/c9.html", 7, 404, "<html><body>Not Found</body></html>"),
]


@pytest.fixture(scope="module")
def site(spark):
    raw = spark.createDataFrame(
        [(pid, url, T0 + datetime.timedelta(hours=h), st, html) for pid, url, h, st, html in PAGES],
        "page_id long, url string, fetched_at timestamp, status int, html string",
    )
    parsed = PG.read_latest_pages(raw).cache()
    return raw, parsed.select("url", "page_id"), parsed


def test_html_reader_rules():
    page = H.read_page(CASE1)
    assert page["opinion"] == "First.It is so ordered."
    assert page["summary"] == "Summary short & sweet"
    assert H.read_page(CASE4)["opinion"] == "" and H.read_page(CASE4)["summary"] == ""
    links = H.read_page(Y2019_P1)["case_links"]
    assert [x["title"] for x in links] == ["Alpha v. Beta & Co.", "In re Gamma", "Delta v. Epsilon"]
    assert H.read_page(Y2020)["next_href"] == "/cases/x/2020/?page=2"
    idx = H.read_page(INDEX)["index_links"]
    assert [(x["href"], x["text"]) for x in idx] == [("/cases/x/2019/", "2019"), (f"{B}/cases/x/2020/", "2020")]
    assert H.read_page("<a class='case-name'></a>")["case_links"] == [{"title": "", "href": None}]


def test_latest_successful_fetch_stands_for_the_url(spark, site):
    raw, stored, _ = site
    latest = {r.url: (r.page_id, r.n_fetches) for r in PG.latest_page_fetches(raw).collect()}
    assert latest[f"{B}/cases/x/2019/c3.html"] == (7, 3)
    assert f"{B}/cases/x/2020/c9.html" not in latest
    assert {r.url: r.page_id for r in stored.collect()}[f"{B}/cases/x/2019/c3.html"] == 7


def test_pagination_stops_at_loop_and_missing_page(spark, site):
    _, stored, parsed = site
    seeds = spark.createDataFrame([(f"{B}/cases/x/2019/",), (f"{B}/cases/x/2020/",), (f"{B}/cases/x/1999/",)], "url string")
    chains = CR.follow_pagination(seeds, CR.next_links(parsed, stored), stored)
    got = sorted((r.seed_url, r.page_pos, r.page_url) for r in chains.collect())
    assert got == [
        (f"{B}/cases/x/2019/", 0, f"{B}/cases/x/2019/"),
        (f"{B}/cases/x/2019/", 1, f"{B}/cases/x/2019/?page=2"),
        (f"{B}/cases/x/2020/", 0, f"{B}/cases/x/2020/"),
    ]
    stops = {r.seed_url: r.reason for r in CR.chain_stops(chains, parsed, stored).collect()}
    assert stops == {f"{B}/cases/x/2019/": "loop", f"{B}/cases/x/2020/": "missing"}


def test_long_chain_is_walked_in_order(spark):
    n = 37
    pages = [(i, f"{B}/l/{i}", T0, 200,
              f'<span class="next pagination page"><a href="/l/{i + 1}">n</a></span>' if i < n - 1 else "")
             for i in range(n)]
    raw = spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp, status int, html string")
    stored = parsed = PG.read_latest_pages(raw)
    chains = CR.follow_pagination(spark.createDataFrame([(f"{B}/l/0",)], "url string"), CR.next_links(parsed, stored), stored)
    assert sorted((r.page_pos, r.page_url) for r in chains.collect()) == [(i, f"{B}/l/{i}") for i in range(n)]


def test_assembled_corpus(spark, site):
    raw, stored, parsed = site
    rows = CR.assemble_corpus(parsed, CR.year_chains(parsed)).orderBy("seq").collect()
    got = [(r.group_pos, r.item_pos, r.seq, r.title, r.opinion) for r in rows]
    assert got == [
        (0, 0, 0, "Alpha v. Beta & Co.", "First.It is so ordered."),
        (0, 1, 1, "Delta v. Epsilon", "new text"),
        (0, 2, 2, "Zeta v. Eta", ""),
        (1, 0, 3, "Theta v. Iota", ""),
    ]
    missing = {r.url: (r.n_links, r.last_status) for r in CR.missing_case_pages(parsed, raw, stored).collect()}
    assert missing == {f"{B}/cases/x/2020/c9.html": (1, 404)}


def test_links_resolve_against_the_base(spark, site):
    _, _, parsed = site
    res = CR.index_links(parsed)
    from docketry.operators.select import resolve_links
    urls = sorted(r.url for r in resolve_links(res, "href", B, "url").collect())
    assert urls == [f"{B}/cases/x/2019/", f"{B}/cases/x/2020/"]
    assert all(r.url.endswith(r.href) for r in resolve_links(res, "href", B, "url").collect())
    df = spark.createDataFrame([(None,), ("Http://x",)], "href string")
    assert [r.url for r in resolve_links(df).collect()] == [None, B + "Http://x"]
    assert parsed.where(F.col("url") == f"{B}/cases/x/").count() == 1


def sequential_crawl(pages):
    """Walk the stored crawl page by page, as a single-machine crawler would."""
    ok = pages[(pages.status == 200) & pages.html.notna()].sort_values(["fetched_at", "page_id"])
    stored = {}
    for r in ok.itertuples():
        stored[r.url] = r.html
    read = {u: H.read_page(h) for u, h in stored.items()}

    def resolve(h):
        return None if h is None else (h if h.startswith("http") else B + h)

    rows = []
    for index_url in sorted(u for u, p in read.items() if p["index_links"]):
        seq = 0
        for g, link in enumerate(read[index_url]["index_links"]):
            url, seen, item = resolve(link["href"]), set(), 0
            while url in stored and url not in seen:
                seen.add(url)
                for c in read[url]["case_links"]:
                    if c["title"] is not None and "In re" in c["title"]:
                        continue
                    case = resolve(c["href"])
                    page = read.get(case, {"opinion": "", "summary": ""})
                    rows.append((index_url, g, item, seq, c["title"], case, page["opinion"], page["summary"]))
                    item += 1
                    seq += 1
                url = resolve(read[url]["next_href"])
    return rows


@pytest.mark.parametrize("which", ["tables", "odd_tables", "big_tables"])
def test_crawl_matches_sequential_walk(spark, request, which, scratch):
    from docketry.plans import crawl
    from docketry.session import read_table

    tables_dir = request.getfixturevalue(which)
    want = sequential_crawl(read_table(spark, tables_dir, "court_pages").toPandas())
    got = crawl.crawl_court_site(spark, tables_dir, out_dir=scratch).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_html_is_parsed_before_any_exchange(spark, site):
    raw, _, _ = site
    plan = PG.read_latest_pages(raw)._jdf.queryExecution().sparkPlan().toString()
    above, below = plan.split("MapInArrow", 1)
    assert "Join" in above and "Join" not in below.split("Project", 1)[0]
    exchanges = [line for line in PG.read_latest_pages(raw)._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert exchanges and not any("html" in line for line in exchanges)


def plain_snapshots(crawls):
    """Per crawl, its number, the urls it stored and its cases, each site walked page by page."""
    states = []
    for number in sorted(set(crawls.crawl)):
        own = crawls[crawls.crawl == number]
        stored = set(own[(own.status == 200) & own.html.notna()].url)
        cases = {}
        for index, _, _, _, title, url, opinion, summary in sequential_crawl(own):
            if url is not None:
                cases.setdefault((index, url), (title, opinion, summary))
        states.append((number, stored, cases))
    return states


def plain_changes(crawls):
    """Compare consecutive crawls case by case."""
    found, states = [], plain_snapshots(crawls)
    for (_, stored, cases), (number, stored_now, now) in zip(states, states[1:]):
        for index, url in cases.keys() | now.keys():
            old, new = cases.get((index, url)), now.get((index, url))
            if index not in stored or index not in stored_now:
                continue
            size = 3 if url in stored and url in stored_now else 1
            change = "added" if old is None else "removed" if new is None else "changed" if old[:size] != new[:size] else None
            if change:
                found.append((number, index, url, (new or old)[0], change))
    return found


def plain_versions(crawls):
    """Follow each case from crawl to crawl."""
    states, found = plain_snapshots(crawls), []
    for index, url in {key for _, _, cases in states for key in cases}:
        own = []
        for number, stored, cases in states:
            text = cases.get((index, url))
            if text is None or url not in stored:
                continue
            if own and own[-1][2] == text:
                own[-1][1] = number
            else:
                own.append([number, number, text])
        listed = [(index, url) in cases for _, stored, cases in states if index in stored][-1]
        for i, (first, last, text) in enumerate(own, 1):
            found.append((index, url, i, first, last, *text, listed and i == len(own)))
    return found


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_recrawl_changes_match_a_plain_comparison(spark, request, which):
    from docketry.plans import crawl
    from docketry.session import read_table

    folder = request.getfixturevalue(which)
    want = plain_changes(read_table(spark, folder, "site_crawls").toPandas())
    got = [tuple(r) for r in crawl.recrawl_changes(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {change for *_, change in got} == {"added", "removed", "changed"}


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_case_versions_match_a_plain_history(spark, request, which):
    from docketry.plans import crawl
    from docketry.session import read_table

    folder = request.getfixturevalue(which)
    want = plain_versions(read_table(spark, folder, "site_crawls").toPandas())
    got = [tuple(r) for r in crawl.case_versions(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {r[2] for r in got} >= {1, 2} and {r[-1] for r in got} == {True, False}


def test_a_text_that_returns_is_a_new_version(spark):
    # Made-up sightings of one case; the third crawl lists it without its page, the last no longer lists it.
    texts = {1: ("a", True), 2: ("b", True), 3: ("", False), 4: ("b", True), 5: ("a", True), 6: None}
    pages = spark.createDataFrame([("i",)], "url string")
    kind = "index_url string, url string, case struct<title: string, opinion: string, summary: string>, has_page boolean"
    crawls = []
    for number, seen in texts.items():
        rows = [("i", "c", (None, seen[0], ""), seen[1] or None)] if seen else []
        crawls.append((number, CR.Snapshot(spark.createDataFrame(rows, kind), pages, pages)))
    got = sorted(tuple(r)[2:] for r in CR.case_versions(crawls).collect())
    assert got == [(1, 1, 1, None, "a", "", False), (2, 2, 4, None, "b", "", False), (3, 5, 5, None, "a", "", False)]
    assert [r.current for r in CR.case_versions(crawls[:5]).orderBy("version").collect()] == [False, False, True]
