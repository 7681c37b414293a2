"""Reports over docket links, recounted in plain Python from the links and the opinions."""

from collections import Counter, defaultdict

from docketry.plans import linking
from docketry.session import read_table


def test_link_reports_recount_the_links(spark, tables):
    links = {r.upper_id: r.lower_id for r in linking.link_opinions(spark, tables).collect()}
    winners = defaultdict(list)
    for upper, lower in links.items():
        winners[lower].append(upper)
    shared = {r.lower_id: (r.n_uppers, sorted(r.upper_ids)) for r in linking.shared_lower_opinions(spark, tables).collect()}
    assert shared == {lower: (len(u), sorted(u)) for lower, u in winners.items() if len(u) > 1}
    assert shared

    courts = {r.court_id: r for r in read_table(spark, tables, "courts").collect()}
    uppers, linked = Counter(), Counter()
    for r in read_table(spark, tables, "opinions").select("opinion_id", "court_id", "year").collect():
        if courts[r.court_id].level == "supreme":
            uppers[courts[r.court_id].jurisdiction, r.year] += 1
            linked[courts[r.court_id].jurisdiction, r.year] += r.opinion_id in links
    rates = linking.link_rate_by_jurisdiction_year(spark, tables).collect()
    assert {(r.jurisdiction, r.year): (r.n_uppers, r.n_linked) for r in rates} == {k: (uppers[k], linked[k]) for k in uppers}
    assert all(r.n_linked <= r.n_keyed <= r.n_uppers for r in rates)
