"""Approximate counts and quantiles stay within their stated error."""

import math
import re
from docketry.plans import forum
from docketry.session import read_table


def test_distinct_commenters_within_five_percent(spark, tables):
    got = forum.approx_distinct_commenters_by_parent(spark, tables).toPandas().set_index("link_id")
    c = read_table(spark, tables, "comments").dropDuplicates(["id"]).toPandas()
    c["link_id"] = c.link_id.str[3:]
    exact = c.groupby("link_id").agg(n=("id", "size"), a=("author", "nunique"))
    assert set(got.index) == set(exact.index)
    assert (got.n_comments == exact.n.loc[got.index]).all()
    assert (abs(got.approx_authors - exact.a.loc[got.index]) <= 0.05 * exact.a.loc[got.index]).all()
