"""DataFrame operators of the ranking: counters, scope mean, filters, ranking,
de-duplication and window assignment.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions."""

from palate.operators.dedup import first_deliveries
from palate.operators.rank import rank_by, rank_order
from palate.operators.scope import (
    attach_scope_mean,
    keep_min_support,
    keep_negative_ratio_below,
    rank_cuisines,
    scope_profile,
    scope_summary,
)
from palate.operators.stats import STAT_COLUMNS, group_stats, merge_stats, with_average

__all__ = [
    "STAT_COLUMNS",
    "attach_scope_mean",
    "first_deliveries",
    "group_stats",
    "keep_min_support",
    "keep_negative_ratio_below",
    "merge_stats",
    "rank_by",
    "rank_cuisines",
    "rank_order",
    "scope_profile",
    "scope_summary",
    "with_average",
]
