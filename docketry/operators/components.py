"""Members that belong together because they share groups, directly or through others.

Groups are never turned into pairs of their members, so one that holds a third of all rows costs no more
than its rows.  Each round every member takes the smallest root that any of its groups holds, passes it
on to its former root, and skips to its root's root; distances shrink by a factor each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.session import checkpoint_root


def connected_members(memberships: DataFrame) -> DataFrame:
    """``member`` and ``root``, the smallest member it is connected to (itself included).

    ``memberships(member, group)`` may repeat rows; no rows give none.
    """
    checkpoint_root(memberships.sparkSession)
    shared = memberships.select("member", "group").distinct().checkpoint(eager=True)
    roots = shared.select("member", F.col("member").alias("root")).distinct()
    while True:
        placed = shared.join(roots, "member")
        least = placed.groupBy("group").agg(F.min("root").alias("least"))
        offers = placed.join(least, "group").select("member", "root", "least")
        lower = (
            offers.select("member", "least")
            .union(offers.where(F.col("root") != F.col("member")).select("root", "least"))
            .groupBy("member")
            .agg(F.min("least").alias("least"))
        )
        hooked = roots.join(lower, "member").select("member", F.col("root").alias("before"), F.least("root", "least").alias("root"))
        hooked = hooked.checkpoint(eager=True)
        onward = hooked.select(F.col("member").alias("root"), F.col("root").alias("further"))
        roots = hooked.join(onward, "root").select("member", "before", F.col("further").alias("root")).checkpoint(eager=True)
        if roots.where(F.col("before") != F.col("root")).isEmpty():
            return roots.select("member", "root")
        roots = roots.select("member", "root")
