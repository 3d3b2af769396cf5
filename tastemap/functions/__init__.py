from tastemap.functions.exprs import (
    BUCKET_ROUNDING,
    N_ERROR_BUCKETS,
    RATING_HIGH,
    RATING_LOW,
    bucket_label,
    clamp,
    double_text,
    error_bucket,
    pearson_from_sums,
    usable,
)

__all__ = [
    "BUCKET_ROUNDING",
    "N_ERROR_BUCKETS",
    "RATING_HIGH",
    "RATING_LOW",
    "bucket_label",
    "clamp",
    "double_text",
    "error_bucket",
    "pearson_from_sums",
    "usable",
]
