"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestream.llm.text import staged


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is connected to, for all ids in ``a`` and ``b``.

    Every id takes the smallest label among its own and its neighbours', then the label
    of that label, so long chains shorten by half each time.  Ends when nothing changes.
    """
    both = staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.min("a")).alias("component")),
                    "components")
    while True:
        near = (both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("component").alias("near")))
        closer = (labels.join(near, labels.id == near.a)
                  .select("id", F.col("component").alias("old"), F.least("component", "near").alias("component")))
        further = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        jumped = staged(closer.join(further, "component")
                        .select("id", "old", F.least("component", "further").alias("component")), "components")
        if jumped.where("component != old").isEmpty():
            return jumped.select("id", "component")
        labels = jumped.select("id", "component")
