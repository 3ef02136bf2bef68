"""PageRank on the bipartite graph of repositories and the IDs they mention."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawtrail.operators.skew import BROADCAST_ROWS, join_skewed
from flawtrail.storage import materialize

_STEPS_PER_CHECKPOINT = 5


def reference_rank(
    found: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Return each ID's ``repo_count`` and PageRank ``score`` after a fixed number of iterations from uniform scores.

    The graph is bipartite, so the final ID scores depend only on the previous iteration's repository scores, which
    depend on the ID scores before that, and so on. Each iteration therefore computes only one side. Scores are
    broadcast if their side has at most ``broadcast_rows`` nodes; otherwise a skew-aware join splits the hot keys.
    """
    edges = materialize(found.select("repo_id", "reference").distinct())
    side_counts = (
        edges.agg(*(F.count_distinct(side).alias(side) for side in edges.columns))
        .first()
        .asDict()
    )
    node_count = max(sum(side_counts.values()), 1)
    side, other_side = (
        ("reference", "repo_id") if iterations % 2 == 0 else ("repo_id", "reference")
    )
    degree = F.count("*").alias("degree")
    score = ((1 - damping) / node_count + damping * F.sum("share")).alias("score")
    scores = edges.groupBy(side).agg(F.lit(1 / node_count).alias("score"), degree)
    for iteration in range(iterations):
        contribs = scores.selectExpr(side, "score / degree AS share")
        if iteration and iteration % _STEPS_PER_CHECKPOINT == 0:
            contribs = materialize(contribs)
        can_broadcast = side_counts[side] <= broadcast_rows
        messages = (
            edges.join(F.broadcast(contribs), side)
            if can_broadcast
            else join_skewed(edges, contribs, [side])
        )
        side, other_side = other_side, side
        scores = messages.groupBy(side).agg(score, degree)
    return scores.withColumnRenamed("degree", "repo_count")
