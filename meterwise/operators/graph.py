"""PageRank of zones over the weighted trip flow graph, as DataFrame iterations.

Edges are aggregated once (partial aggregation); each iteration joins the
current ranks to the normalized edges and sums contributions per
destination.  Dangling mass enters as a scalar subquery.  Each
iteration's ranks are written to the shared scratch folder, which keeps every
plan one iteration deep and lets a lost executor cost a re-read.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.session import materialize, remove_scratch, scratch_location


def flow_edges(valid: DataFrame) -> DataFrame:
    """Weighted edges (src, dst, w): trips from pickup zone to drop-off zone."""
    rows = valid.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    return rows.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-11, max_iter: int = 400,
    check_every: int = 5,
) -> DataFrame:
    """(zone_id, rank) with rank summing to 1; nodes without out-edges spread their rank evenly.

    Each iteration is one job that writes the new ranks; ``tol`` bounds the
    L1 change of the rank vector in one iteration, checked every
    ``check_every`` iterations.  Ranks that still change by more after
    ``max_iter`` iterations are returned with a warning.  Earlier ranks are
    deleted as soon as newer ones are written.
    """
    edges = materialize(edges, "pagerank-edges-raw")
    nodes = materialize(
        edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
        .distinct(), "pagerank-nodes",
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("zone_id"), F.lit(None).cast("double").alias("rank"))
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = materialize(
        edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")),
        "pagerank-edges",
    )
    sources = materialize(out.select(F.col("src").alias("node")), "pagerank-sources")
    base = (1.0 - damping) / n
    ranks = materialize(nodes.withColumn("rank", F.lit(1.0 / n)), "pagerank-ranks")
    for i in range(1, max_iter + 1):
        dangling = ranks.join(sources, "node", "left_anti").agg(
            F.coalesce(F.sum("rank"), F.lit(0.0)).alias("m")
        )
        flow = norm.join(ranks.withColumnRenamed("node", "src"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        new = materialize(nodes.join(flow, "node", "left").select(
            "node",
            (F.lit(base) + F.lit(damping) * (F.coalesce(F.col("inflow"), F.lit(0.0))
                                             + dangling.scalar() / F.lit(float(n)))).alias("rank"),
        ), "pagerank-ranks")
        converged = False
        if i % check_every == 0:
            delta = new.join(ranks.withColumnRenamed("rank", "old"), "node").agg(
                F.sum(F.abs(F.col("rank") - F.col("old")))
            ).first()[0]
            converged = delta is not None and delta < tol
        remove_scratch(ranks.sparkSession, scratch_location(ranks))
        ranks = new
        if converged:
            break
    else:
        warnings.warn(f"PageRank has not converged after {max_iter} iterations", stacklevel=2)
    return ranks.select(F.col("node").alias("zone_id"), "rank")
