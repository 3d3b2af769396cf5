"""Run one named query: ``python -m tastemap NAME DATA_DIR [OUTPUT_DIR]``.

``DATA_DIR`` holds the review tables as Parquet. Without ``OUTPUT_DIR`` the
first rows are shown; with it the whole result is written there as Parquet
(the folder must not exist). Under ``spark-submit`` the cluster settings come
from the submit command; set ``spark.checkpoint.dir`` to shared storage.
"""

from __future__ import annotations

import inspect
import sys

from pyspark.sql import SparkSession

from tastemap.plans import jobs


def query_names() -> list[str]:
    """Public ``(spark, data_dir)`` functions of :mod:`tastemap.plans.jobs`."""
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str]) -> int:
    names = query_names()
    if len(argv) not in (2, 3) or argv[0] not in names:
        print(__doc__.strip(), file=sys.stderr)
        print("queries: " + ", ".join(names), file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"tastemap {argv[0]}").getOrCreate()
    result = getattr(jobs, argv[0])(spark, argv[1])
    if len(argv) == 3:
        result.write.mode("errorifexists").parquet(argv[2])
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
