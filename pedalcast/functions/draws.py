"""Deterministic random sampling based on row keys.

Values are derived from a hash of the key, so they do not depend on row order or partitioning, and
a task retried after an executor failure samples the same rows.
"""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform(salt: str, seed: int, *key: Column | str) -> Column:
    """Hash the key to a uniform value in [0, 1). Different salts give independent values."""
    digest = F.xxhash64(F.lit(f"{salt}/{seed}"), *key)
    return F.shiftrightunsigned(digest, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)


def poisson(uniform_value: Column, mean: float) -> Column:
    """Convert a uniform value to a Poisson count by inverse transform sampling.

    The CDF table omits counts more than seven standard deviations from the mean, whose probability
    is below 1e-11.
    """
    half_width = 7 * math.sqrt(mean) + 4
    counts = range(max(0, math.ceil(mean - half_width)), math.floor(mean + half_width))
    pmf = (
        math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        for count in counts
    )
    cdf_sql = ", ".join(f"{threshold!r}D" for threshold in accumulate(pmf))
    thresholds_met = F.filter(
        F.expr(f"array({cdf_sql})"), lambda threshold: threshold <= uniform_value
    )
    return F.array_size(thresholds_met) + counts.start
