"""Approximate quantiles from mergeable sketches, which avoid collecting or sorting each group."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def approximate_quantiles(
    value: Column, percentiles: Sequence[int], rank_error: float = 0.0005
) -> list[Column]:
    """Return aggregates named ``p05``, ``p50``, etc., each within ``rank_error`` of its true rank."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(value, probabilities, round(1 / rank_error))
    return [
        quantiles[i].alias(f"p{percentile:02d}")
        for i, percentile in enumerate(percentiles)
    ]
