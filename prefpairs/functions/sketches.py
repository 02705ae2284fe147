"""Approximate distinct counts with mergeable sketches.

``hll_sketch_agg`` keeps a compact list of hashes while a group is small and
switches to a HyperLogLog array (``2 ** lg_k`` four-bit registers) only when
the group grows, so many small groups stay cheap, unlike a fixed-size
register array per group.  The sketch skips empty strings, so every value is
given a constant prefix first: the empty string then counts as a value like
any other, and NULL is still not counted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Register-count exponent: relative standard error is about 1.04 / sqrt(2 ** 14), 0.8 %.
DEFAULT_LG_K = 14


def approx_distinct(col: str | Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-NULL values of ``col`` in the group."""
    value = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), value), lg_k))
