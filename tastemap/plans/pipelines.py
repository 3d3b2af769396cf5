"""The end-to-end jobs: neighbourhood CF, factorisation CF, similarity report.

Each job reads rating tables, writes its outputs into a folder it is given
(which must not exist yet), prints a text report (or hands each line to the
``emit`` function it is given), and returns DataFrames over what it wrote. Intermediate results used more than once are written as
Parquet in the job folder and read back, which cuts the lineage (a lost
executor recomputes from the written table, not from the raw input) and
keeps every later step from recomputing the join-heavy part.
"""

from __future__ import annotations

import math
import time
from decimal import ROUND_HALF_UP, Decimal
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import als as als_ops
from tastemap.operators.evaluation import absolute_errors, join_actuals, report
from tastemap.operators.ids import dense_index, encode_ratings, from_codes, ordered_codes, to_codes
from tastemap.operators.item_neighbourhood import predict_from_items
from tastemap.operators.leanings import PENALTY, fit_leanings, predict_from_leanings
from tastemap.operators.neighbourhood import score_pairs
from tastemap.operators.pair_blocks import weighted_pairs
from tastemap.operators.profiles import (
    pair_table,
    request_pairs,
    user_means_from_pairs,
)
from tastemap.sources.export_lines import (
    classify_lines,
    good_lines,
    line_counts,
    quarantined_lines,
    ratings_from_good_lines,
)
from tastemap.sources.writers import CSV_SEPARATOR, SPACED_SEPARATOR, write_predictions

Logger = Callable[[str], None]

# Text report formats of the jobs: error buckets, RMSE (neighbourhood job),
# user-pair count, RMSE to three decimals (factorisation job), user count,
# elapsed time and raw-line counts.
BUCKET_LINE = ">={k} and <{k1}: {n}"
RMSE_LINE = "RMSE = {value}"
PAIR_COUNT_LINE = "Count is {n}"
ALS_RMSE_LINE = "Mean Squared Error = {value}"
USER_COUNT_LINE = "Users: {n}"
SCORED_ROWS_LINE = "Scored rows: {n}"
ELAPSED_LINE = "Elapsed: {seconds} s"
LINE_COUNTS_LINE = "good lines: {n_good}, quarantined: {n_quarantined}, headers: {n_header}"


def bucket_lines(figures: dict) -> list[str]:
    """The five error-bucket lines of a report row (``b0`` .. ``b4``)."""
    return [BUCKET_LINE.format(k=k, k1=k + 1, n=figures[f"b{k}"]) for k in range(5)]


def _materialise(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def shortest_text(value: float | None) -> str:
    """A double as the shortest decimal that reads back to it."""
    return "null" if value is None else repr(float(value))


def coded_scores(pairs: DataFrame, requests: DataFrame, mode: str, out_dir: str) -> DataFrame:
    """:func:`score_pairs` on long codes instead of string IDs, decoded at the end.

    The ratings are copied to several places; they carry two 8-byte codes
    instead of two IDs of twenty-odd bytes. Codes are assigned
    in byte order of the IDs, so the neighbour rule ``v > u`` is unchanged.
    The code tables are written once and used for both directions.
    """
    users = _materialise(
        ordered_codes(pairs.select("user_id").unionByName(requests.select("user_id")), "user_id"),
        f"{out_dir}/user_codes",
    )
    businesses = _materialise(
        ordered_codes(pairs.select("business_id").unionByName(requests.select("business_id")), "business_id"),
        f"{out_dir}/business_codes",
    )
    coded_pairs = _materialise(
        to_codes(to_codes(pairs, users, "user_id"), businesses, "business_id"), f"{out_dir}/coded_pairs"
    )
    coded_means = _materialise(user_means_from_pairs(coded_pairs), f"{out_dir}/coded_means")
    coded_requests = to_codes(to_codes(requests, users, "user_id"), businesses, "business_id")
    scored = score_pairs(coded_pairs, coded_means, coded_requests, mode)
    return from_codes(from_codes(scored, users, "user_id"), businesses, "business_id")


@dataclass
class UserCFResult:
    predictions: DataFrame  # user_id, business_id, prediction
    scored_pairs: DataFrame  # everything score_requests returns
    scored_rows: DataFrame  # test rows with prediction and error
    report: dict
    lines: list[str]
    prediction_path: str
    seconds: int


def user_based_cf_job(
    spark: SparkSession,
    train: DataFrame,
    test: DataFrame,
    out_dir: str,
    mode: str = "upper",
    emit: Logger = print,
) -> UserCFResult:
    """Predict every test pair from similar users, write the file, report errors.

    The pair work runs on long codes that sort like the IDs' bytes (see
    :func:`coded_scores`).
    """
    start = time.time()
    pairs = _materialise(pair_table(train), f"{out_dir}/train_pairs")
    requests = _materialise(request_pairs(test), f"{out_dir}/requests")
    scored = coded_scores(pairs, requests, mode, out_dir)
    scored_pairs = _materialise(scored, f"{out_dir}/scored_pairs")
    n_users = spark.read.parquet(f"{out_dir}/coded_means").count()
    predictions = scored_pairs.select("user_id", "business_id", "prediction")
    prediction_path = write_predictions(predictions, f"{out_dir}/predictions", CSV_SEPARATOR)
    rows = absolute_errors(join_actuals(test, predictions))
    figures = report(rows).collect()[0].asDict()
    n_pairs = n_users * (n_users - 1) // 2
    lines = bucket_lines(figures)
    lines.append(RMSE_LINE.format(value=shortest_text(figures["rmse"])))
    lines.append(PAIR_COUNT_LINE.format(n=n_pairs))
    seconds = int(round(time.time() - start))
    for line in lines:
        emit(line)
    emit(SCORED_ROWS_LINE.format(n=figures["n"]))
    emit(ELAPSED_LINE.format(seconds=seconds))
    figures["n_pairs"] = n_pairs
    return UserCFResult(predictions, scored_pairs, rows, figures, lines, prediction_path, seconds)


@dataclass
class PredictionResult:
    predictions: DataFrame
    scored_rows: DataFrame
    report: dict
    lines: list[str]
    prediction_path: str


def _write_and_judge(predictions: DataFrame, test: DataFrame, out_dir: str, emit: Logger) -> PredictionResult:
    """Write the predictions as a table and as text, and report their errors over the test rows."""
    predictions = _materialise(predictions, f"{out_dir}/predictions_table")
    prediction_path = write_predictions(predictions, f"{out_dir}/predictions", CSV_SEPARATOR)
    rows = absolute_errors(join_actuals(test, predictions))
    figures = report(rows).collect()[0].asDict()
    lines = bucket_lines(figures)
    lines += [RMSE_LINE.format(value=shortest_text(figures["rmse"])), SCORED_ROWS_LINE.format(n=figures["n"])]
    for line in lines:
        emit(line)
    return PredictionResult(predictions, rows, figures, lines, prediction_path)


def item_based_cf_job(spark: SparkSession, train: DataFrame, test: DataFrame, out_dir: str, emit: Logger = print) -> PredictionResult:
    """Predict every test pair from the user's ratings of similar businesses, write the file, report errors."""
    return _write_and_judge(predict_from_items(train, test), test, out_dir, emit)


def bias_based_cf_job(
    spark: SparkSession, train: DataFrame, test: DataFrame, out_dir: str, penalty: float = PENALTY, emit: Logger = print
) -> PredictionResult:
    """Predict every test pair from the mean rating and how its user and business lean from it.

    The leanings are written to ``user_leanings`` and ``business_leanings``.
    """
    users = _materialise(dense_index(train, "user_id"), f"{out_dir}/user_codes")
    businesses = _materialise(dense_index(train, "business_id"), f"{out_dir}/business_codes")
    coded = encode_ratings(train.select("user_id", "business_id", "rating"), users, businesses)
    mean, of_users, of_businesses = fit_leanings(coded, penalty)
    of_users = of_users.join(users.withColumnRenamed("idx", "user_idx"), "user_idx").select("user_id", "leaning")
    of_businesses = of_businesses.join(businesses.withColumnRenamed("idx", "business_idx"), "business_idx").select("business_id", "leaning")
    of_users = _materialise(of_users, f"{out_dir}/user_leanings")
    of_businesses = _materialise(of_businesses, f"{out_dir}/business_leanings")
    asked = test.select("user_id", "business_id").distinct()
    predictions = predict_from_leanings(asked, mean, of_users, of_businesses, "user_id", "business_id")
    return _write_and_judge(predictions.select("user_id", "business_id", "prediction"), test, out_dir, emit)


@dataclass
class ModelCFResult:
    predictions: DataFrame
    scored_rows: DataFrame
    factors: DataFrame
    report: dict
    lines: list[str]
    prediction_path: str
    seconds: int


def round_half_up(value: float, digits: int = 3) -> str:
    """Fixed-point text with ``digits`` decimals, halves rounded up."""
    quantum = Decimal(1).scaleb(-digits)
    return str(Decimal(repr(float(value))).quantize(quantum, rounding=ROUND_HALF_UP))


def model_based_cf_job(
    spark: SparkSession,
    train: DataFrame,
    test: DataFrame,
    out_dir: str,
    emit: Logger = print,
    seed: int = als_ops.SEED,
) -> ModelCFResult:
    """Encode IDs, fit ALS, predict warm test pairs, write the file, report errors."""
    start = time.time()
    users, businesses = als_ops.dictionaries(train, test)
    users = _materialise(users, f"{out_dir}/user_ids")
    businesses = _materialise(businesses, f"{out_dir}/business_ids")
    encoded = encode_ratings(train.select("user_id", "business_id", "rating"), users, businesses)
    model = als_ops.als_fit(encoded, seed=seed)
    factors = _materialise(als_ops.factor_table(model, users, businesses), f"{out_dir}/factors")
    predictions = _materialise(als_ops.als_predict(model, test, users, businesses), f"{out_dir}/predictions_table")
    prediction_path = write_predictions(predictions, f"{out_dir}/predictions", SPACED_SEPARATOR)
    rows = absolute_errors(join_actuals(test, predictions))
    figures = report(rows).collect()[0].asDict()
    lines = bucket_lines(figures)
    rmse_text = "null" if figures["rmse"] is None or math.isnan(figures["rmse"]) else round_half_up(figures["rmse"])
    lines.append(ALS_RMSE_LINE.format(value=rmse_text))
    seconds = int(round(time.time() - start))
    for line in lines:
        emit(line)
    return ModelCFResult(predictions, rows, factors, figures, lines, prediction_path, seconds)


@dataclass
class SimilarityResult:
    similarity: DataFrame  # user_a, user_b, n_corated, corated_mean_a, corated_mean_b, weight
    profiles: DataFrame
    n_users: int
    seconds: int


def user_similarity_job(
    spark: SparkSession,
    train: DataFrame,
    out_dir: str,
    emit: Logger = print,
) -> SimilarityResult:
    """Write user profiles and the pair statistics table, report user count and time.

    A profile is a run of rows, one for each rating, sorted by business.
    """
    start = time.time()
    rows = train.select("user_id", "business_id", F.col("rating").cast("double").alias("rating"))
    profiles = _materialise(rows.orderBy("user_id", "business_id", "rating"), f"{out_dir}/profiles")
    pairs = _materialise(pair_table(train), f"{out_dir}/train_pairs")
    n_users = pairs.select("user_id").distinct().count()
    stats = _materialise(weighted_pairs(pairs), f"{out_dir}/pair_statistics")
    seconds = int(round(time.time() - start))
    emit(USER_COUNT_LINE.format(n=n_users))
    emit(ELAPSED_LINE.format(seconds=seconds))
    return SimilarityResult(stats, profiles, n_users, seconds)


@dataclass
class ParsedExport:
    train: DataFrame
    test: DataFrame
    good: DataFrame
    quarantine: DataFrame
    counts: dict


def parse_export(spark: SparkSession, lines: DataFrame, out_dir: str, emit: Logger = print) -> ParsedExport:
    """Classify raw export lines once, write good rows and the quarantine, report counts."""
    classified = _materialise(classify_lines(lines), f"{out_dir}/classified_lines")
    good = good_lines(classified)
    quarantine = quarantined_lines(classified)
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    counts = line_counts(classified, lines).collect()[0].asDict()
    emit(LINE_COUNTS_LINE.format(**counts))
    train, test = ratings_from_good_lines(good)
    return ParsedExport(train, test, good, spark.read.parquet(f"{out_dir}/quarantine"), counts)


def preview(df: DataFrame, n: int, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n sort), or any ``n`` rows."""
    if order:
        return df.orderBy(*order).limit(n)
    return df.limit(n)


def text_lines(spark: SparkSession, lines: list[str]) -> DataFrame:
    """``line_no, line`` from a short report kept on the driver."""
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no bigint, line string")


__all__ = [
    "ModelCFResult",
    "ParsedExport",
    "PredictionResult",
    "SimilarityResult",
    "UserCFResult",
    "bias_based_cf_job",
    "coded_scores",
    "item_based_cf_job",
    "model_based_cf_job",
    "parse_export",
    "preview",
    "round_half_up",
    "shortest_text",
    "text_lines",
    "user_based_cf_job",
    "user_similarity_job",
]
