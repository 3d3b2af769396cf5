"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowest and highest star of the rating scale that predictions are clipped to.
RATING_LOW = 0.0
RATING_HIGH = 5.0

# Number of whole-star error buckets in an error histogram: [0,1) ... [4,5).
N_ERROR_BUCKETS = 5

# Errors are rounded to this many decimals before bucketing, so an error that
# is a whole number up to floating-point noise lands in the higher bucket.
BUCKET_ROUNDING = 9


def usable(user: str = "user_id", item: str = "business_id", rating: str = "rating") -> Column:
    """A rating row is usable when its user, item and rating are all present."""
    return F.col(user).isNotNull() & F.col(item).isNotNull() & F.col(rating).isNotNull()


def clamp(value: Column, low: float = RATING_LOW, high: float = RATING_HIGH) -> Column:
    """Clip into [low, high]; a null stays null and NaN stays NaN.

    ``least``/``greatest`` would turn null into a bound, so ``when`` is used.
    """
    return F.when(value > F.lit(high), F.lit(high)).when(value < F.lit(low), F.lit(low)).otherwise(value)


def error_bucket(error: Column) -> Column:
    """Whole-star bucket 0..4 of a non-negative absolute error; null for 5 or more."""
    rounded = F.round(error, BUCKET_ROUNDING)
    return F.when(rounded < F.lit(float(N_ERROR_BUCKETS)), F.floor(rounded).cast("int"))


def bucket_label(bucket: Column) -> Column:
    """Label of bucket k: '>=k and <k+1'."""
    return F.concat(F.lit(">="), bucket.cast("string"), F.lit(" and <"), (bucket + F.lit(1)).cast("string"))


def double_text(value: Column) -> Column:
    """A double as the shortest decimal text that reads back to it ('4.0', '3.5')."""
    return value.cast("double").cast("string")


# Share of its two terms below which a covariance is rounding and counts as zero.
COVARIANCE_ROUNDING = 1e-13


def pearson_from_sums(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column, constant: Column) -> Column:
    """Pearson correlation from a group's count and five sums; 0 if ``constant``: one side never varies.

    With c = n*sxy - sx*sy and va, vb the same for x and y, the correlation
    with each mean taken over the group is c / sqrt(va * vb). For ratings on a
    half-star grid every term is exact in double precision; for other ratings
    a covariance within rounding of zero is taken as zero. The result is kept in
    [-1, 1] against rounding of the square root.
    """
    cov = n * sxy - sx * sy
    va = n * sxx - sx * sx
    vb = n * syy - sy * sy
    raw = cov / F.sqrt(va * vb)
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw))
    varies = ~constant & (va > 0) & (vb > 0)
    related = F.abs(cov) > COVARIANCE_ROUNDING * (F.abs(n * sxy) + F.abs(sx * sy))
    return F.when(varies & related, bounded).otherwise(F.lit(0.0))
