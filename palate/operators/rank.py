"""Dense 1-based ranks over a total order.

``row_number()`` over a window moves every row of a scope into one task.  That
is only done when the caller has counted the rows and the count is at most
``SINGLE_TASK_ROWS``.  Otherwise the rows are range-partitioned and sorted by
Spark, each row is tagged with its partition and position, the tagged rows are
checkpointed so that tags are stable, and each partition's offset is the count
of rows in earlier partitions of the same scope.  The offsets table has at most
one row per partition and scope; Spark broadcasts it when it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palate.session import materialize


def rank_order() -> tuple[Column, ...]:
    """Ranking order of cuisines: best average first, ties by name in
    code-point order, the null group last."""
    return (F.desc("avg_points"), F.asc_nulls_last("cuisine"))


# Rows a single task may rank with a window function.
SINGLE_TASK_ROWS = 2_000_000


def rank_by(
    df: DataFrame,
    order: Sequence[Column] | None = None,
    scope: Sequence[str] = (),
    name: str = "rank",
    counted_rows: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order``, restarting in each scope.

    ``order`` must be total within a scope (the ranking uses the cuisine as the
    last key), so ranks are deterministic.  ``counted_rows`` is an upper bound
    of the rows of ``df`` that the caller has counted; without it, or above
    ``SINGLE_TASK_ROWS``, the distributed method is used.
    """
    order = rank_order() if order is None else order
    if counted_rows is not None and counted_rows <= SINGLE_TASK_ROWS:
        w = Window.partitionBy(*[F.col(c) for c in scope]).orderBy(*order)
        return df.withColumn(name, F.row_number().over(w).cast("bigint"))
    ordered = df.orderBy(*[F.col(c) for c in scope], *order)
    tagged = materialize(
        ordered.select(
            "*",
            F.spark_partition_id().alias("_rank_part"),
            F.monotonically_increasing_id().alias("_rank_pos"),
        )
    )
    blocks = tagged.groupBy("_rank_part", *scope).agg(
        F.min("_rank_pos").alias("_rank_first"),
        F.count(F.lit(1)).alias("_rank_n"),
    )
    earlier = Window.partitionBy(*[F.col(c) for c in scope]).orderBy("_rank_part")
    blocks = blocks.withColumn(
        "_rank_before",
        F.coalesce(
            F.sum("_rank_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_rank_n")
    ranked = tagged.join(blocks, ["_rank_part", *scope])
    return ranked.withColumn(
        name,
        (F.col("_rank_before") + F.col("_rank_pos") - F.col("_rank_first") + 1).cast("bigint"),
    ).drop("_rank_part", "_rank_pos", "_rank_first", "_rank_before")
