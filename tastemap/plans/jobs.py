"""One function per named query: ``(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the review tables as Parquet
(``train_reviews``, ``test_reviews``, ``review_lines``). Every function reads
the whole tables, keeps usable rows (user, business and rating present), and
returns a lazy DataFrame unless the query is a job whose outputs must be
written first; those write into a new folder under the session's checkpoint
folder and return DataFrames over what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import als as als_ops
from tastemap.operators import evaluation as ev
from tastemap.operators import profiles as prof
from tastemap.operators import similarity as sim
from tastemap.operators import similar_items
from tastemap.operators.as_of import totals_before
from tastemap.operators.close_pairs import close_rating_pairs as count_close_pairs
from tastemap.operators.cube import rating_cube as cube_of
from tastemap.operators.evaluation import report
from tastemap.operators.line_changes import line_changes
from tastemap.operators.ordering import ranked
from tastemap.operators.quality import dataset_summary as summary_of
from tastemap.operators.recommendation import recommend
from tastemap.operators.shifts import rating_shifts as shifts_of
from tastemap.operators.ids import decode_pairs, encode_ratings as encode_with, id_dictionary
from tastemap.operators.neighbourhood import (
    clamp_predictions as clamp_raw,
    cold_start_fallback as fallback_of,
    neighbour_contributions as contributions_of,
    prediction_paths as paths_of,
    predictions,
    raw_predictions,
    score_both_rules,
    score_requests,
)
from tastemap.plans import blending, model_selection, pipelines, visit_ranking
from tastemap.session import stage_table, work_path
from tastemap.sources import export_lines as lines_ops
from tastemap.sources.rating_store import RatingStore, add_delivery, compare_deliveries
from tastemap.sources.reviews import CLEAN_LINES_TABLE, LINES_TABLE, TEST_TABLE, TRAIN_TABLE, read_table, table_path, test_ratings, train_ratings
from tastemap.sources.writers import CSV_SEPARATOR, SPACED_SEPARATOR, read_numbered_lines, write_prediction_file
from tastemap.streaming import jobs as stream
from tastemap.streaming import bursts, monthly
from tastemap.streaming.jobs import StreamPaths

# ---------------------------------------------------------------- profiles


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each train user's (business, rating) list, repeats kept, ordered by business then rating."""
    return prof.user_profiles(train_ratings(spark, data_dir))


def user_business_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct businesses each train user rated, in byte order."""
    return prof.user_business_sets(train_ratings(spark, data_dir))


def business_user_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct train users of each business: the inverted index of the neighbour search."""
    return prof.business_user_sets(train_ratings(spark, data_dir))


def rating_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per train (user, business) pair: the largest, with the pair's row count."""
    return prof.rating_lookup(train_ratings(spark, data_dir))


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each train user's mean over all their rows: the baseline of every neighbourhood prediction."""
    return prof.user_means(train_ratings(spark, data_dir))


def user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct train users."""
    return prof.user_count(train_ratings(spark, data_dir))


def user_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered train-user pairs the similarity search considers, n(n-1)/2."""
    return prof.user_pair_count(train_ratings(spark, data_dir))


def request_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, business) pairs the test rows ask for, with how often each is asked."""
    return prof.request_pairs(test_ratings(spark, data_dir))


def union_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of train and test rows tagged with their source: the input of the ID dictionaries."""
    return prof.union_ratings(train_ratings(spark, data_dir), test_ratings(spark, data_dir))


def cold_test_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test users without train rows (predicted 0 by the neighbourhood job, dropped by ALS)."""
    return prof.cold_test_users(train_ratings(spark, data_dir), test_ratings(spark, data_dir))


def cold_test_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test businesses without train rows (predicted from the user's mean)."""
    return prof.cold_test_businesses(train_ratings(spark, data_dir), test_ratings(spark, data_dir))


def test_train_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs rated in train and test; they are still predicted, never looked up."""
    return prof.test_train_overlap(train_ratings(spark, data_dir), test_ratings(spark, data_dir))


def duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train pairs rated more than once, with how the repeats differ."""
    return prof.duplicate_pairs(train_ratings(spark, data_dir))


def preview_profiles(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The first n user profiles in byte order of the user ID."""
    return pipelines.preview(user_profiles(spark, data_dir), n, ["user_id"])


def approx_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct train users."""
    est = prof.approx_distinct(train_ratings(spark, data_dir), "user_id")
    return est.select(F.col("estimate").alias("n_users_estimate"))


def approx_business_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of the distinct businesses of train and of test."""
    train = prof.approx_distinct(train_ratings(spark, data_dir), "business_id").select(
        F.lit("train").alias("source"), F.col("estimate").alias("n_businesses_estimate")
    )
    test = prof.approx_distinct(test_ratings(spark, data_dir), "business_id").select(
        F.lit("test").alias("source"), F.col("estimate").alias("n_businesses_estimate")
    )
    return train.unionByName(test)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, user, business and pair counts per table, with what the usable-row rule drops."""
    return summary_of(
        read_table(spark, data_dir, TRAIN_TABLE), read_table(spark, data_dir, TEST_TABLE)
    )


# -------------------------------------------------------------- similarity


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.rating_lookup(train_ratings(spark, data_dir))


def corated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both users' ratings for every business two users (a < b) share."""
    return sim.corated_pairs(_lookup(spark, data_dir))


def shared_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user pair with a common business, the shared businesses."""
    return sim.shared_items(_lookup(spark, data_dir))


def corated_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's mean over the businesses shared with another user, both directions."""
    return sim.corated_means(_lookup(spark, data_dir))


def pearson_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson weight and overlap of every user pair sharing a business, zeros included."""
    return sim.pearson_similarity(_lookup(spark, data_dir))


def nonzero_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """User pairs whose Pearson weight is not zero."""
    return sim.nonzero_weights(sim.pearson_similarity(_lookup(spark, data_dir)))


def top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ten strongest neighbours."""
    return sim.top_neighbours(sim.pearson_similarity(_lookup(spark, data_dir)))


def similarity_weight_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """User pairs sharing a business by tenth of the weight range."""
    return sim.weight_histogram(sim.pearson_similarity(_lookup(spark, data_dir)))


def dense_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every unordered pair of train users, 0 where they share nothing."""
    return sim.dense_similarity(_lookup(spark, data_dir))


def overlap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workload of the similarity search: users, pairs, overlapping and non-zero pairs."""
    return sim.overlap_summary(_lookup(spark, data_dir))


def user_similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The similarity job: writes profiles and pair statistics, returns the pair table."""
    result = pipelines.user_similarity_job(
        spark, train_ratings(spark, data_dir), work_path(spark, "user_similarity_report")
    )
    return result.similarity.select(
        "user_a", "user_b", "n_corated", "corated_mean_a", "corated_mean_b", "weight"
    )


# ------------------------------------------------------------------- IDs


def user_id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """A unique integer code for every user of train and test."""
    return id_dictionary(train_ratings(spark, data_dir), test_ratings(spark, data_dir), "user_id")


def business_id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """A unique integer code for every business of train and test."""
    return id_dictionary(train_ratings(spark, data_dir), test_ratings(spark, data_dir), "business_id")


def encode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train rows with integer user and business codes."""
    train, test = train_ratings(spark, data_dir), test_ratings(spark, data_dir)
    users, businesses = als_ops.dictionaries(train, test)
    return encode_with(train, users, businesses).select(
        "review_id", "user_idx", "business_idx", F.col("rating").cast("double").alias("rating")
    )


def decode_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test rows encoded and decoded again, to show the dictionaries invert."""
    train, test = train_ratings(spark, data_dir), test_ratings(spark, data_dir)
    users, businesses = als_ops.dictionaries(train, test)
    both = prof.union_ratings(train, test)
    coded = encode_with(both, users, businesses).select("review_id", "source", "user_idx", "business_idx", "rating")
    return decode_pairs(coded, users, businesses).select("review_id", "source", "user_id", "business_id", "rating")


# ------------------------------------------------------- neighbourhood CF


def _train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return train_ratings(spark, data_dir), test_ratings(spark, data_dir)


def neighbour_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested pair, each upper neighbour's weight and rating deviation."""
    train, test = _train_test(spark, data_dir)
    pairs = stage_table(prof.pair_table(train), "train_pairs")
    return contributions_of(pairs, prof.user_means_from_pairs(pairs), prof.request_pairs(test), "upper")


def user_cf_raw_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unclipped neighbourhood predictions with neighbours sorting after the user."""
    return raw_predictions(*_train_test(spark, data_dir), mode="upper")


def user_cf_raw_symmetric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unclipped neighbourhood predictions with neighbours on both sides of the user."""
    return raw_predictions(*_train_test(spark, data_dir), mode="symmetric")


def cold_start_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested pairs without a usable neighbour, with the reason and fallback value."""
    return fallback_of(score_requests(*_train_test(spark, data_dir), mode="upper"))


def clamp_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and clipped predictions side by side, with whether clipping changed the value."""
    return clamp_raw(user_cf_raw_upper(spark, data_dir))


def prediction_paths(spark: SparkSession, data_dir: str, mode: str = "upper") -> DataFrame:
    """Pairs and test rows per prediction path (unknown user or business, no neighbour, neighbours)."""
    return paths_of(score_requests(*_train_test(spark, data_dir), mode=mode))


def sort_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped predictions with their 1-based position in (user, business) byte order."""
    return ranked(predictions(*_train_test(spark, data_dir), mode="upper"), ["user_id", "business_id"])


def user_based_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbourhood job (upper rule): writes predictions and reports; returns the predictions."""
    train, test = _train_test(spark, data_dir)
    result = pipelines.user_based_cf_job(spark, train, test, work_path(spark, "user_based_cf"), "upper")
    return result.predictions


def user_based_cf_symmetric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbourhood job with neighbours on both sides of the user."""
    train, test = _train_test(spark, data_dir)
    result = pipelines.user_based_cf_job(spark, train, test, work_path(spark, "user_based_cf_symmetric"), "symmetric")
    return result.predictions


def item_based_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item-based job: writes predictions from similar businesses and reports; returns the predictions."""
    train, test = _train_test(spark, data_dir)
    return pipelines.item_based_cf_job(spark, train, test, work_path(spark, "item_based_cf")).predictions


def bias_based_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline job: predicts from how users and businesses lean from the mean rating; returns the predictions."""
    train, test = _train_test(spark, data_dir)
    return pipelines.bias_based_cf_job(spark, train, test, work_path(spark, "bias_based_cf")).predictions


def blended_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blending job: three models and their mix, weighed by their errors on the latest year."""
    return blending.blend_job(*_train_test(spark, data_dir), work_path(spark, "blended_cf")).predictions


def join_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test row with the neighbourhood prediction of its pair."""
    train, test = _train_test(spark, data_dir)
    return ev.join_actuals(test, predictions(train, test, "upper"))


def _scored_rows(spark: SparkSession, data_dir: str, mode: str = "upper") -> DataFrame:
    train, test = _train_test(spark, data_dir)
    return ev.absolute_errors(ev.join_actuals(test, predictions(train, test, mode)))


def absolute_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute error of the neighbourhood prediction for each test row."""
    return _scored_rows(spark, data_dir).select("review_id", "user_id", "business_id", "error")


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows per whole-star absolute-error bucket 0..4 of the neighbourhood job."""
    return ev.error_histogram(_scored_rows(spark, data_dir))


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, MSE and RMSE of the neighbourhood job over all test rows."""
    return ev.rmse(_scored_rows(spark, data_dir))


def evaluation_report(spark: SparkSession, data_dir: str, mode: str = "upper") -> DataFrame:
    """One-row accuracy summary: bucket counts, overflow, MSE and RMSE."""
    one = report(_scored_rows(spark, data_dir, mode))
    return one.select(F.lit(mode).alias("mode"), "n", "b0", "b1", "b2", "b3", "b4", "over5", "mse", "rmse")


def symmetric_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test row with both neighbour rules' predictions and errors."""
    train, test = _train_test(spark, data_dir)
    pairs = stage_table(prof.pair_table(train), "train_pairs")
    means = prof.user_means_from_pairs(pairs)
    requests = prof.request_pairs(test)
    both = score_both_rules(pairs, means, requests)
    rows = test.select("review_id", "user_id", "business_id", F.col("rating").cast("double").alias("rating")).join(
        both, ["user_id", "business_id"], "inner"
    )
    return rows.select(
        "review_id",
        "user_id",
        "business_id",
        "rating",
        "upper",
        "symmetric",
        F.abs(F.col("rating") - F.col("upper")).alias("error_upper"),
        F.abs(F.col("rating") - F.col("symmetric")).alias("error_symmetric"),
    )


def preview_predictions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Any n rows of the neighbourhood predictions."""
    return pipelines.preview(predictions(*_train_test(spark, data_dir), mode="upper"), n)


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbourhood job's text report: five bucket lines, RMSE and the pair count."""
    train, test = _train_test(spark, data_dir)
    result = pipelines.user_based_cf_job(spark, train, test, work_path(spark, "report_lines"), "upper")
    return pipelines.text_lines(spark, result.lines)


# -------------------------------------------------------- factorisation CF


def _als_parts(spark: SparkSession, data_dir: str):
    train, test = _train_test(spark, data_dir)
    users, businesses = als_ops.dictionaries(train, test)
    encoded = encode_with(train.select("user_id", "business_id", "rating"), users, businesses)
    model = als_ops.als_fit(encoded)
    return train, test, users, businesses, model


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-3 ALS factors of every train user and business."""
    _, _, users, businesses, model = _als_parts(spark, data_dir)
    return als_ops.factor_table(model, users, businesses)


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS predictions (factor dot products) for the warm test pairs."""
    _, test, users, businesses, model = _als_parts(spark, data_dir)
    return als_ops.als_predict(model, test, users, businesses)


def _als_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    _, test, users, businesses, model = _als_parts(spark, data_dir)
    return ev.absolute_errors(ev.join_actuals(test, als_ops.als_predict(model, test, users, businesses)))


def als_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm test rows with their ALS prediction and absolute error."""
    return _als_scored(spark, data_dir)


def als_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm test rows per whole-star absolute-error bucket of the ALS model."""
    return ev.error_histogram(_als_scored(spark, data_dir))


def als_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, MSE and RMSE of the ALS model over the warm test rows."""
    return ev.rmse(_als_scored(spark, data_dir))


def model_based_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The factorisation job: writes predictions and reports; returns the predictions."""
    train, test = _train_test(spark, data_dir)
    return pipelines.model_based_cf_job(spark, train, test, work_path(spark, "model_based_cf")).predictions


def als_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The factorisation job's text report: five bucket lines and the RMSE to three decimals."""
    train, test = _train_test(spark, data_dir)
    result = pipelines.model_based_cf_job(spark, train, test, work_path(spark, "als_report_lines"))
    return pipelines.text_lines(spark, result.lines)


def model_comparison_common_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of both models over exactly the same warm test rows."""
    train, test, users, businesses, model = _als_parts(spark, data_dir)
    warm = als_ops.als_predict(model, test, users, businesses).withColumnRenamed("prediction", "p_als")
    neighbourhood = predictions(train, test, "upper").withColumnRenamed("prediction", "p_cf")
    rows = test.select("user_id", "business_id", F.col("rating").cast("double").alias("rating")).join(
        warm, ["user_id", "business_id"], "inner"
    ).join(neighbourhood, ["user_id", "business_id"], "inner")
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((F.col("rating") - F.col("p_cf")) ** 2)).alias("rmse_user_cf"),
        F.sqrt(F.avg((F.col("rating") - F.col("p_als")) ** 2)).alias("rmse_als"),
    )


def recommend_businesses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each train user's k best businesses by the factor model among those they have not rated."""
    train = train_ratings(spark, data_dir)
    users, businesses = model_selection.code_tables(train)
    coded = stage_table(encode_with(train, users, businesses).select("user_idx", "business_idx", "rating"), "coded-ratings")
    best = recommend(als_ops.als_fit(coded), coded, k)
    return decode_pairs(best, users, businesses).select("user_id", "rank", "business_id", "score")


def implicit_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visit job: learns from visits alone, writes recommendations, returns how well held-out visits rank."""
    train, test = read_table(spark, data_dir, TRAIN_TABLE), read_table(spark, data_dir, TEST_TABLE)
    return visit_ranking.visit_job(spark, train, test, work_path(spark, "implicit_cf")).ranking


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of three models in each year of the train ratings, learned from the years before."""
    return model_selection.yearly_backtest(train_ratings(spark, data_dir))


def tune_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor-model settings by their error on the latest year; the best is refitted and reported."""
    return model_selection.tune_factor_model(*_train_test(spark, data_dir))


# ------------------------------------------------------- ratings over time


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test row with the count and mean of its user's and its business's earlier train ratings."""
    train, test = _train_test(spark, data_dir)
    rows = test.select("review_id", "user_id", "business_id", F.col("rating").cast("double").alias("rating"), "reviewed_at")
    by_user = stage_table(totals_before(rows, train, "user_id", "reviewed_at", "rating", "user"), "user-features")
    return totals_before(by_user, train, "business_id", "reviewed_at", "rating", "business")


def close_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of train ratings by different users within 24 hours, by business and day."""
    return count_close_pairs(train_ratings(spark, data_dir))


def rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, means and medians of the train ratings by month and business, with all subtotals."""
    return cube_of(train_ratings(spark, data_dir))


def rating_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the train ratings by user, adds the test ratings, and compares each user's ratings in both."""
    path = work_path(spark, "rating_store")
    store = RatingStore(path.rsplit("/", 1)[1].replace("-", "_"), path)
    add_delivery(store, train_ratings(spark, data_dir), "train")
    add_delivery(store, test_ratings(spark, data_dir), "test")
    return compare_deliveries(spark, store, "train", "test")


def rating_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month in which each business's mean train rating shifted most."""
    return shifts_of(train_ratings(spark, data_dir))


def similar_businesses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each business's k most similar businesses by how the same users rated both."""
    return similar_items.similar_businesses(train_ratings(spark, data_dir), k)


# ---------------------------------------------------------- raw export lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES_TABLE)


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export lines without their file's header, wherever it repeats."""
    return lines_ops.drop_header_lines(_lines(spark, data_dir))


def drop_marked_lines(spark: SparkSession, data_dir: str, marker: str = lines_ops.HEADER_MARKER) -> DataFrame:
    """Raw export lines that do not contain the marker text."""
    return lines_ops.drop_marked_lines(_lines(spark, data_dir), marker)


def read_ratings_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings parsed from the checked export lines; any malformed data line fails the job."""
    return lines_ops.read_ratings_strict(read_table(spark, data_dir, CLEAN_LINES_TABLE))


def read_ratings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings parsed from the good raw lines; bad lines are written to a quarantine table."""
    parsed = pipelines.parse_export(spark, _lines(spark, data_dir), work_path(spark, "read_ratings_quarantine"))
    return parsed.good


def export_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that the raw export has more or less often than the checked one before it."""
    return line_changes(read_table(spark, data_dir, CLEAN_LINES_TABLE), _lines(spark, data_dir))


def user_based_cf_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbourhood job run on ratings parsed from the raw export lines."""
    out = work_path(spark, "user_based_cf_from_files")
    parsed = pipelines.parse_export(spark, _lines(spark, data_dir), f"{out}/parsed")
    return pipelines.user_based_cf_job(spark, parsed.train, parsed.test, f"{out}/job", "upper").predictions


def model_based_cf_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The factorisation job run on ratings parsed from the raw export lines."""
    out = work_path(spark, "model_based_cf_from_files")
    parsed = pipelines.parse_export(spark, _lines(spark, data_dir), f"{out}/parsed")
    return pipelines.model_based_cf_job(spark, parsed.train, parsed.test, f"{out}/job").predictions


def _stand_in_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest test rating of each distinct test pair, as a prediction to write."""
    return test_ratings(spark, data_dir).groupBy("user_id", "business_id").agg(
        F.max(F.col("rating").cast("double")).alias("prediction")
    )


def write_predictions_spaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes 'user, business, prediction' lines sorted by user and business; returns them numbered."""
    path = write_prediction_file(_stand_in_predictions(spark, data_dir), work_path(spark, "predictions_spaced"), SPACED_SEPARATOR)
    return read_numbered_lines(spark, path)


def write_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes 'user,business,prediction' lines sorted by user and business; returns them numbered."""
    path = write_prediction_file(_stand_in_predictions(spark, data_dir), work_path(spark, "predictions_csv"), CSV_SEPARATOR)
    return read_numbered_lines(spark, path)


# -------------------------------------------------------------- streaming


def _stream_paths(spark: SparkSession, name: str):
    root = work_path(spark, name)
    return StreamPaths(f"{root}/output", f"{root}/checkpoints")


def stream_ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the raw lines into a ratings table and a quarantine; returns the ratings."""
    paths = _stream_paths(spark, "stream_ingest_ratings")
    stream.ingest_export_lines(spark, table_path(data_dir, LINES_TABLE), paths)
    return stream.ingested_ratings(spark, paths)


def stream_quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the raw lines like :func:`stream_ingest_ratings`; returns the bad ones with their reasons."""
    paths = _stream_paths(spark, "stream_quarantine_lines")
    stream.ingest_export_lines(spark, table_path(data_dir, LINES_TABLE), paths)
    return stream.ingested_quarantine(spark, paths).withColumnRenamed("text", "line")


def stream_user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keeps per-user means current from streamed train rows; returns the current means."""
    paths = _stream_paths(spark, "stream_user_means")
    stream.maintain_user_means(spark, table_path(data_dir, TRAIN_TABLE), paths)
    return stream.current_user_means(spark, paths)


def stream_rating_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts the per-pair lookup from streamed train rows; returns the current lookup."""
    paths = _stream_paths(spark, "stream_rating_lookup")
    stream.maintain_rating_lookup(spark, table_path(data_dir, TRAIN_TABLE), paths)
    return stream.current_rating_lookup(spark, paths)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores streamed test rows against the train neighbourhood; returns the scored rows."""
    paths = _stream_paths(spark, "stream_score_requests")
    stream.score_test_stream(spark, train_ratings(spark, data_dir), table_path(data_dir, TEST_TABLE), paths)
    return stream.scored_test_rows(spark, paths)


def stream_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running accuracy of streamed test rows; returns the final totals."""
    paths = _stream_paths(spark, "stream_error_metrics")
    stream.score_test_stream(spark, train_ratings(spark, data_dir), table_path(data_dir, TEST_TABLE), paths)
    return stream.running_metrics(spark, paths)


def stream_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly figures per business from streamed train rows; returns all months, late rows counted."""
    paths = _stream_paths(spark, "stream_monthly_ratings")
    monthly.maintain_monthly_ratings(spark, table_path(data_dir, TRAIN_TABLE), paths)
    return monthly.monthly_ratings(spark, paths)


def stream_rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports users who rate many businesses in quick succession from streamed train rows; returns the bursts that stand."""
    paths = _stream_paths(spark, "stream_rating_bursts")
    bursts.maintain_rating_bursts(spark, table_path(data_dir, TRAIN_TABLE), paths)
    return bursts.rating_bursts(spark, paths)
