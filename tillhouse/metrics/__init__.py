"""Semantic layer of governed metrics, each defined once and computed on demand for any dimensions and filters."""

from tillhouse.metrics.filters import Between
from tillhouse.metrics.request import (
    MetricRequestError,
    accumulate,
    break_down,
    query_metrics,
)

__all__ = ["Between", "MetricRequestError", "accumulate", "break_down", "query_metrics"]
