"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (a, b) with the smallest node they reach.

    Returns (node, component), one row per node that has a link.  In each round
    a node takes the smallest label among its neighbours', then the label of
    the node that its label names, which halves the way to the smallest node.
    Labels only ever fall, so a round that leaves their sum unchanged is the last.
    No round broadcasts the labels, as they grow with the graph.
    """
    both = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")))
    total = _total(labels)
    while True:
        heard = both.join(labels.withColumnRenamed("node", "b").hint("merge"), "b").select(F.col("a").alias("node"), "component")
        lowered = cut_lineage(heard.union(labels).groupBy("node").agg(F.min("component").alias("component")))
        named = lowered.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = cut_lineage(lowered.join(named.hint("merge"), "component").select("node", F.col("next").alias("component")))
        before, total = total, _total(labels)
        if total == before:
            return labels


def _total(labels: DataFrame):
    return labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
