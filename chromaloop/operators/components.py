"""Connected components of a large graph with large-star / small-star rounds.

The algorithm (Kiveris et al., SoCC 2014) alternates two local rewrites of the
edge set until every component is a star around its smallest vertex.  It
needs O(log^2 n) rounds instead of the O(diameter) of label propagation, which
matters for clusters that chain along the matrix diagonal.  Every round is
two aggregates and two joins; the edge set is checkpointed between rounds so
the plan stays short and a lost executor recomputes only the last round.

Edges are stored once, as (u, v) with u < v.  All aggregates use map-side
combine, and the joins against the per-vertex minimum are skew-split by
adaptive execution when one star centre collects a large component.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chromaloop.session import cut_lineage

MAX_ROUNDS = 64

log = logging.getLogger(__name__)


def _large_star(edges: DataFrame, group: list[str]) -> DataFrame:
    # Every larger neighbour v of u is re-linked to the minimum of u's closed neighbourhood.
    smaller = edges.groupBy(*group, F.col("v").alias("u")).agg(F.min("u").alias("m"))
    joined = edges.join(smaller.hint("merge"), [*group, "u"], "left")
    root = F.coalesce(F.least(F.col("u"), F.col("m")), F.col("u"))
    return joined.select(
        *group, root.alias("u"), F.col("v"), (root != F.col("u")).cast("int").alias("changed")
    )


def _small_star(edges: DataFrame, group: list[str]) -> DataFrame:
    # Every vertex and its smaller neighbours are re-linked to the smallest of them.
    m = edges.groupBy(*group, F.col("v").alias("x")).agg(
        F.min("u").alias("m"), F.max("changed").alias("changed")
    )
    joined = edges.select(*group, "u", "v").join(
        m.select(*group, F.col("x").alias("v"), "m").hint("merge"), [*group, "v"], "inner"
    )
    moved = joined.filter(F.col("u") != F.col("m")).select(
        *group, F.col("m").alias("u"), F.col("u").alias("v"), F.lit(1).alias("changed")
    )
    own = m.select(*group, F.col("m").alias("u"), F.col("x").alias("v"), "changed")
    return (
        moved.unionByName(own)
        .groupBy(*group, "u", "v")
        .agg(F.max("changed").alias("changed"))
    )


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    group: list[str],
    id_col: str = "id",
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    ``vertices`` has ``group`` columns and ``id_col``; ``edges`` has ``group``
    columns, ``src`` and ``dst`` (undirected; duplicates and self-loops are
    fine).  Components never span two groups.  Returns the vertex rows with a
    ``label`` column.

    A round is one large-star and one small-star step, materialised by a
    single checkpoint job; an observed metric counts the edges either step
    rewrote, and a round that rewrites nothing proves the fixed point (every
    component a star around its minimum).  Raises if the cap is reached.
    """
    e = edges.select(
        *group, F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")
    ).filter(F.col("u") != F.col("v"))
    for round_no in range(max_rounds):
        seen = Observation(f"components-{uuid.uuid4().hex}")
        step = _small_star(_large_star(e, group), group).observe(
            seen, F.coalesce(F.sum("changed"), F.lit(0)).alias("changed")
        )
        e = cut_lineage(step).select(*group, "u", "v")
        if seen.get["changed"] == 0:
            log.info("connected components converged after %d rounds", round_no + 1)
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    leaves = e.select(*group, F.col("v").alias(id_col), F.col("u").alias("label"))
    return vertices.join(leaves.hint("merge"), [*group, id_col], "left").withColumn(
        "label", F.coalesce(F.col("label"), F.col(id_col))
    )
