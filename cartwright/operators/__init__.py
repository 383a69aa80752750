"""Reusable DataFrame transforms shared by the reports and jobs."""

from cartwright.operators.aggregates import count_by, copies_of, order_totals, revenue_by_product
from cartwright.operators.joins import unmatched, unknown_reference
from cartwright.operators.periods import in_month, in_year, within
from cartwright.operators.ranking import dense_rank_top, top_k

__all__ = [
    "count_by", "copies_of", "order_totals", "revenue_by_product", "unmatched",
    "unknown_reference", "in_month", "in_year", "within", "dense_rank_top", "top_k",
]
