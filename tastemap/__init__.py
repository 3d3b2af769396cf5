"""tastemap: rating prediction (collaborative filtering) as Spark DataFrame jobs.

Modules
-------
sources     read review tables and raw CSV export lines, write prediction files
functions   column expressions shared by the operators (clamp, buckets, formats)
operators   DataFrame-in, DataFrame-out building blocks: profiles, similarity,
            neighbourhood prediction, ID dictionaries, ALS, evaluation
plans       the end-to-end jobs and one function per named query
streaming   Structured Streaming versions of ingest, means, lookup and scoring
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
