"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for the nodes of `links` (a, b); others aren't returned.

    In each round every node points to the smallest node that it or a neighbour knows,
    then to what that one points to. Links are rewritten between the nodes pointed to, and those
    inside one component vanish, so hubs shrink from round to round. Each round is stored.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = stored(links, "components/links")
    label = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a")).toDF("node", "other")
        best = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("to"))
        best = stored(best, "components/steps")
        far = best.toDF("to", "further")
        best = stored(best.join(far, "to").select("node", F.least("to", "further").alias("to")), "components/steps")
        step = best.toDF("label", "to")
        if label is None:
            label = best.toDF("node", "label")
        else:
            label = label.join(step, "label", "left").select("node", F.coalesce("to", "label").alias("label"))
        label = stored(label, "components/labels")
        moved = links.join(best.toDF("a", "x"), "a").join(best.toDF("b", "y"), "b")
        links = stored(
            moved.where("x <> y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct(), "components/links"
        )
    if label is None:
        label = links.toDF("node", "label")
    return label.toDF("node", "component")
