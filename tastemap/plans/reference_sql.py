"""Reference SQL (DuckDB dialect) stating what the deterministic queries return.

The tables are views named ``train_reviews``, ``test_reviews``,
``review_lines`` and ``clean_lines``. These statements are straightforward, single-machine
formulations of the same definitions; the tests run them and compare their
results with the Spark jobs. Queries whose values depend on a random start
(the factor model) or are estimates have no statement here.
"""

from __future__ import annotations

# Usable rows of both rating tables, the one-rating-per-pair lookup, user
# means, and the co-rated sums of every user pair a < b.
BASE_CTES = """
t AS (
    SELECT review_id, user_id, business_id, rating, reviewed_at FROM train_reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND rating IS NOT NULL
),
q AS (
    SELECT review_id, user_id, business_id, rating, reviewed_at FROM test_reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND rating IS NOT NULL
),
lookup AS (SELECT user_id, business_id, max(rating) AS r, count(*) AS n_rows FROM t GROUP BY user_id, business_id),
means AS (SELECT user_id, avg(rating) AS m, count(*) AS n FROM t GROUP BY user_id),
sums AS (
    SELECT a.user_id AS ua, b.user_id AS ub, count(*)::DOUBLE AS n,
           sum(a.r) AS sx, sum(b.r) AS sy, sum(a.r * a.r) AS sxx, sum(b.r * b.r) AS syy, sum(a.r * b.r) AS sxy
    FROM lookup a JOIN lookup b ON a.business_id = b.business_id AND a.user_id < b.user_id
    GROUP BY a.user_id, b.user_id
),
weights AS (
    SELECT ua, ub, n, sx / n AS mean_a, sy / n AS mean_b,
           CASE WHEN n * sxx - sx * sx > 0 AND n * syy - sy * sy > 0
                THEN greatest(-1.0, least(1.0, (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy))))
                ELSE 0.0 END AS w
    FROM sums
),
requests AS (SELECT user_id, business_id, count(*) AS n_rows FROM q GROUP BY user_id, business_id)
"""

# Neighbour contributions and raw predictions for both neighbour rules.
PREDICTION_CTES = BASE_CTES + """,
contrib_upper AS (
    SELECT rq.user_id, rq.business_id, l.user_id AS neighbour_id, w.w, l.r - m.m AS dev
    FROM requests rq
    JOIN lookup l ON l.business_id = rq.business_id AND l.user_id > rq.user_id
    JOIN weights w ON w.ua = rq.user_id AND w.ub = l.user_id AND w.w <> 0
    JOIN means m ON m.user_id = l.user_id
),
contrib_symmetric AS (
    SELECT rq.user_id, rq.business_id, l.user_id AS neighbour_id, w.w, l.r - m.m AS dev
    FROM requests rq
    JOIN lookup l ON l.business_id = rq.business_id AND l.user_id <> rq.user_id
    JOIN weights w ON w.ua = least(rq.user_id, l.user_id) AND w.ub = greatest(rq.user_id, l.user_id) AND w.w <> 0
    JOIN means m ON m.user_id = l.user_id
),
raw_upper AS (
    SELECT rq.user_id, rq.business_id, rq.n_rows, um.m AS mean_u, a.cnt,
           coalesce(um.m, 0) + CASE WHEN a.den > 0 THEN a.num / a.den ELSE 0 END AS p
    FROM requests rq
    LEFT JOIN means um ON um.user_id = rq.user_id
    LEFT JOIN (SELECT user_id, business_id, count(*) AS cnt, sum(w * dev) AS num, sum(abs(w)) AS den
               FROM contrib_upper GROUP BY user_id, business_id) a
      ON a.user_id = rq.user_id AND a.business_id = rq.business_id
),
raw_symmetric AS (
    SELECT rq.user_id, rq.business_id, rq.n_rows, um.m AS mean_u, a.cnt,
           coalesce(um.m, 0) + CASE WHEN a.den > 0 THEN a.num / a.den ELSE 0 END AS p
    FROM requests rq
    LEFT JOIN means um ON um.user_id = rq.user_id
    LEFT JOIN (SELECT user_id, business_id, count(*) AS cnt, sum(w * dev) AS num, sum(abs(w)) AS den
               FROM contrib_symmetric GROUP BY user_id, business_id) a
      ON a.user_id = rq.user_id AND a.business_id = rq.business_id
),
pred_upper AS (
    SELECT user_id, business_id, CASE WHEN p > 5 THEN 5.0 WHEN p < 0 THEN 0.0 ELSE p END AS prediction FROM raw_upper
),
pred_symmetric AS (
    SELECT user_id, business_id, CASE WHEN p > 5 THEN 5.0 WHEN p < 0 THEN 0.0 ELSE p END AS prediction FROM raw_symmetric
),
scored_upper AS (
    SELECT q.review_id, q.user_id, q.business_id, q.rating, p.prediction, abs(q.rating - p.prediction) AS e
    FROM q JOIN pred_upper p ON p.user_id = q.user_id AND p.business_id = q.business_id
),
scored_symmetric AS (
    SELECT q.review_id, q.user_id, q.business_id, q.rating, p.prediction, abs(q.rating - p.prediction) AS e
    FROM q JOIN pred_symmetric p ON p.user_id = q.user_id AND p.business_id = q.business_id
)
"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip()}\n{body.strip()}\n"


def _report(scored: str, mode: str) -> str:
    buckets = ", ".join(f"count(*) FILTER (WHERE round(e, 9) >= {k} AND round(e, 9) < {k + 1}) AS b{k}" for k in range(5))
    return (
        f"SELECT '{mode}' AS mode, count(*) AS n, {buckets}, count(*) FILTER (WHERE round(e, 9) >= 5) AS over5, "
        f"avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse FROM {scored}"
    )


def _histogram(scored: str) -> str:
    return f"""
SELECT k AS bucket, '>=' || k || ' and <' || (k + 1) AS label,
       (SELECT count(*) FROM {scored} s WHERE round(s.e, 9) >= k AND round(s.e, 9) < k + 1) AS n
FROM range(0, 5) r(k)
"""


# Raw export lines: header per file, then the three-field parse.
LINES_CTES = r"""
headers AS (SELECT file, line AS header FROM review_lines WHERE line_no = 1),
body AS (
    SELECT l.* FROM review_lines l LEFT JOIN headers h ON h.file = l.file
    WHERE h.header IS NULL OR l.line <> h.header
),
split AS (
    SELECT line_id, file, line_no, line,
           string_split(regexp_replace(line, ',+$', ''), ',') AS f
    FROM body
),
parsed AS (
    SELECT line_id, file, line_no, line, f,
           regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS third
    FROM split
),
good AS (
    SELECT line_id, file, line_no, f[1] AS user_id, f[2] AS business_id, CAST(third AS DOUBLE) AS rating
    FROM parsed
    WHERE len(f) = 3
      AND regexp_full_match(third, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(third AS DOUBLE))
)
"""


QUERIES: dict[str, str] = {
    "user_profiles": _with(
        BASE_CTES,
        "SELECT user_id, list({'business_id': business_id, 'rating': rating} ORDER BY business_id, rating) AS ratings, "
        "count(*) AS n_ratings FROM t GROUP BY user_id",
    ),
    "preview_profiles": _with(
        BASE_CTES,
        "SELECT user_id, list({'business_id': business_id, 'rating': rating} ORDER BY business_id, rating) AS ratings, "
        "count(*) AS n_ratings FROM t GROUP BY user_id ORDER BY user_id LIMIT 2",
    ),
    "user_business_sets": _with(
        BASE_CTES,
        "SELECT user_id, list(DISTINCT business_id ORDER BY business_id) AS businesses, "
        "count(DISTINCT business_id) AS n_businesses FROM t GROUP BY user_id",
    ),
    "business_user_sets": _with(
        BASE_CTES,
        "SELECT business_id, list(DISTINCT user_id ORDER BY user_id) AS users, "
        "count(DISTINCT user_id) AS n_users FROM t GROUP BY business_id",
    ),
    "rating_lookup": _with(BASE_CTES, "SELECT user_id, business_id, r AS rating, n_rows FROM lookup"),
    "stream_rating_lookup": _with(BASE_CTES, "SELECT user_id, business_id, r AS rating, n_rows FROM lookup"),
    "user_means": _with(BASE_CTES, "SELECT user_id, m AS mean_rating, n AS n_ratings FROM means"),
    "stream_user_means": _with(BASE_CTES, "SELECT user_id, m AS mean_rating, n AS n_ratings FROM means"),
    "user_count": _with(BASE_CTES, "SELECT count(DISTINCT user_id) AS n_users FROM t"),
    "user_pair_count": _with(
        BASE_CTES,
        "SELECT n AS n_users, n * (n - 1) // 2 AS n_pairs FROM (SELECT count(DISTINCT user_id)::BIGINT AS n FROM t)",
    ),
    "corated_pairs": _with(
        BASE_CTES,
        "SELECT a.user_id AS user_a, b.user_id AS user_b, a.business_id, a.r AS rating_a, b.r AS rating_b "
        "FROM lookup a JOIN lookup b ON a.business_id = b.business_id AND a.user_id < b.user_id",
    ),
    "shared_items": _with(
        BASE_CTES,
        "SELECT a.user_id AS user_a, b.user_id AS user_b, list(a.business_id ORDER BY a.business_id) AS businesses, "
        "count(*) AS n_shared FROM lookup a JOIN lookup b ON a.business_id = b.business_id AND a.user_id < b.user_id "
        "GROUP BY a.user_id, b.user_id",
    ),
    "corated_means": _with(
        BASE_CTES,
        "SELECT ua AS user_id, ub AS other_user_id, mean_a AS corated_mean, n::BIGINT AS n_shared FROM weights "
        "UNION ALL SELECT ub, ua, mean_b, n::BIGINT FROM weights",
    ),
    "pearson_similarity": _with(
        BASE_CTES, "SELECT ua AS user_a, ub AS user_b, n::BIGINT AS n_corated, w AS weight FROM weights"
    ),
    "nonzero_weights": _with(
        BASE_CTES, "SELECT ua AS user_a, ub AS user_b, n::BIGINT AS n_corated, w AS weight FROM weights WHERE w <> 0"
    ),
    "user_similarity_report": _with(
        BASE_CTES,
        "SELECT ua AS user_a, ub AS user_b, n::BIGINT AS n_corated, mean_a AS corated_mean_a, "
        "mean_b AS corated_mean_b, w AS weight FROM weights",
    ),
    "dense_similarity": _with(
        BASE_CTES,
        "SELECT a.user_id AS user_a, b.user_id AS user_b, coalesce(w.w, 0.0) AS weight "
        "FROM (SELECT DISTINCT user_id FROM t) a JOIN (SELECT DISTINCT user_id FROM t) b ON a.user_id < b.user_id "
        "LEFT JOIN weights w ON w.ua = a.user_id AND w.ub = b.user_id",
    ),
    "overlap_summary": _with(
        BASE_CTES,
        "SELECT u.n AS n_users, u.n * (u.n - 1) // 2 AS n_pairs, o.n_overlapping, o.n_nonzero, o.n_corated_rows "
        "FROM (SELECT count(DISTINCT user_id)::BIGINT AS n FROM t) u, "
        "(SELECT count(*) AS n_overlapping, count(*) FILTER (WHERE w <> 0) AS n_nonzero, "
        "coalesce(sum(n), 0)::BIGINT AS n_corated_rows FROM weights) o",
    ),
    "request_pairs": _with(BASE_CTES, "SELECT user_id, business_id, n_rows FROM requests"),
    "union_ratings": _with(
        BASE_CTES,
        "SELECT 'train' AS source, review_id, user_id, business_id, rating, reviewed_at FROM t "
        "UNION ALL SELECT 'test', review_id, user_id, business_id, rating, reviewed_at FROM q",
    ),
    "cold_test_users": _with(
        BASE_CTES,
        "SELECT user_id, count(*) AS n_test_rows FROM q WHERE user_id NOT IN (SELECT user_id FROM t) GROUP BY user_id",
    ),
    "cold_test_businesses": _with(
        BASE_CTES,
        "SELECT business_id, count(*) AS n_test_rows FROM q "
        "WHERE business_id NOT IN (SELECT business_id FROM t) GROUP BY business_id",
    ),
    "test_train_overlap": _with(
        BASE_CTES,
        "SELECT l.user_id, l.business_id, l.r AS train_rating, l.n_rows AS n_train_rows, rq.n_rows AS n_test_rows "
        "FROM lookup l JOIN requests rq ON rq.user_id = l.user_id AND rq.business_id = l.business_id",
    ),
    "duplicate_pairs": _with(
        BASE_CTES,
        "SELECT user_id, business_id, count(*) AS n_rows, count(DISTINCT review_id) AS n_reviews, "
        "count(DISTINCT rating) AS n_ratings, min(rating) AS min_rating, max(rating) AS max_rating "
        "FROM t GROUP BY user_id, business_id HAVING count(*) >= 2",
    ),
    "dataset_summary": """
WITH tr AS (SELECT * FROM train_reviews), te AS (SELECT * FROM test_reviews),
s AS (
    SELECT 'train' AS source, * FROM tr UNION ALL SELECT 'test', * FROM te
),
u AS (SELECT * FROM s WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND rating IS NOT NULL)
SELECT a.source, a.n_rows, coalesce(b.n_usable, 0) AS n_usable, coalesce(b.n_users, 0) AS n_users,
       coalesce(b.n_businesses, 0) AS n_businesses, coalesce(b.n_pairs, 0) AS n_pairs,
       coalesce(b.n_usable - d.n_distinct, 0) AS n_exact_repeats,
       coalesce(b.n_out_of_range, 0) AS n_out_of_range, coalesce(b.n_half, 0) AS n_half
FROM (SELECT source, count(*) AS n_rows FROM s GROUP BY source) a
LEFT JOIN (
    SELECT source, count(*) AS n_usable, count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_businesses,
           count(DISTINCT (user_id, business_id)) AS n_pairs,
           count(*) FILTER (WHERE rating < 1 OR rating > 5) AS n_out_of_range,
           count(*) FILTER (WHERE rating >= 1 AND rating <= 5 AND rating <> floor(rating)) AS n_half
    FROM u GROUP BY source
) b ON a.source = b.source
LEFT JOIN (SELECT source, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM u) GROUP BY source) d ON d.source = a.source
""",
    "neighbour_contributions": _with(
        PREDICTION_CTES,
        "SELECT user_id, business_id, neighbour_id, w AS weight, dev AS deviation FROM contrib_upper",
    ),
    "user_cf_raw_upper": _with(PREDICTION_CTES, "SELECT user_id, business_id, p AS prediction FROM raw_upper"),
    "user_cf_raw_symmetric": _with(PREDICTION_CTES, "SELECT user_id, business_id, p AS prediction FROM raw_symmetric"),
    "user_based_cf": _with(PREDICTION_CTES, "SELECT user_id, business_id, prediction FROM pred_upper"),
    "stream_score_requests": _with(
        PREDICTION_CTES,
        "SELECT review_id, user_id, business_id, rating, prediction, e AS error FROM scored_upper",
    ),
    "user_based_cf_symmetric": _with(PREDICTION_CTES, "SELECT user_id, business_id, prediction FROM pred_symmetric"),
    "clamp_predictions": _with(
        PREDICTION_CTES,
        "SELECT user_id, business_id, p AS raw, CASE WHEN p > 5 THEN 5.0 WHEN p < 0 THEN 0.0 ELSE p END AS prediction, "
        "(p > 5 OR p < 0) AS clipped FROM raw_upper",
    ),
    "cold_start_fallback": _with(
        PREDICTION_CTES,
        "SELECT user_id, business_id, CASE WHEN mean_u IS NULL THEN 'unknown_user' "
        "WHEN business_id NOT IN (SELECT business_id FROM lookup) THEN 'unknown_business' ELSE 'no_neighbour' END AS reason, "
        "p AS prediction FROM raw_upper WHERE cnt IS NULL",
    ),
    "prediction_paths": _with(
        PREDICTION_CTES,
        """SELECT k.path, coalesce(c.n_pairs, 0) AS n_pairs, coalesce(c.n_rows, 0) AS n_rows
FROM (VALUES ('unknown_user'), ('unknown_business'), ('no_neighbour'), ('neighbours')) k(path)
LEFT JOIN (
    SELECT CASE WHEN mean_u IS NULL THEN 'unknown_user'
                WHEN business_id NOT IN (SELECT business_id FROM lookup) THEN 'unknown_business'
                WHEN cnt IS NULL THEN 'no_neighbour' ELSE 'neighbours' END AS path,
           count(*) AS n_pairs, sum(n_rows)::BIGINT AS n_rows
    FROM raw_upper GROUP BY 1
) c ON c.path = k.path""",
    ),
    "sort_predictions": _with(
        PREDICTION_CTES,
        "SELECT row_number() OVER (ORDER BY user_id, business_id) AS position, user_id, business_id, prediction "
        "FROM pred_upper",
    ),
    "join_actuals": _with(
        PREDICTION_CTES, "SELECT review_id, user_id, business_id, rating, prediction FROM scored_upper"
    ),
    "absolute_errors": _with(PREDICTION_CTES, "SELECT review_id, user_id, business_id, e AS error FROM scored_upper"),
    "error_histogram": _with(PREDICTION_CTES, _histogram("scored_upper")),
    "rmse": _with(PREDICTION_CTES, "SELECT count(*) AS n, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse FROM scored_upper"),
    "evaluation_report": _with(PREDICTION_CTES, _report("scored_upper", "upper")),
    "stream_error_metrics": _with(
        PREDICTION_CTES,
        "SELECT n, b0, b1, b2, b3, b4, over5, mse, rmse FROM (" + _report("scored_upper", "upper") + ")",
    ),
    "symmetric_scored_rows": _with(
        PREDICTION_CTES,
        "SELECT u.review_id, u.user_id, u.business_id, u.rating, u.prediction AS upper, s.prediction AS symmetric, "
        "u.e AS error_upper, abs(u.rating - s.prediction) AS error_symmetric FROM scored_upper u "
        "JOIN pred_symmetric s ON s.user_id = u.user_id AND s.business_id = u.business_id",
    ),
    "drop_header_lines": _with(LINES_CTES, "SELECT line_id, file, line_no, line FROM body"),
    "drop_marked_lines": "SELECT line_id, file, line_no, line FROM review_lines WHERE position('user_id' IN line) = 0\n",
    "read_ratings_quarantine": _with(LINES_CTES, "SELECT line_id, file, line_no, user_id, business_id, rating FROM good"),
    "stream_ingest_ratings": _with(LINES_CTES, "SELECT line_id, file, line_no, user_id, business_id, rating FROM good"),
}


# Earlier train ratings of each test row's user and business, by comparing every row.
EARLIER_RATINGS = _with(
    BASE_CTES,
    """SELECT q.review_id, q.user_id, q.business_id, q.rating, q.reviewed_at, u.n AS user_n, u.m AS user_mean, b.n AS business_n, b.m AS business_mean
FROM q,
LATERAL (SELECT count(*) AS n, avg(t.rating) AS m FROM t WHERE t.user_id = q.user_id AND t.reviewed_at < q.reviewed_at) u,
LATERAL (SELECT count(*) AS n, avg(t.rating) AS m FROM t WHERE t.business_id = q.business_id AND t.reviewed_at < q.reviewed_at) b""",
)

# Adjusted cosine of every pair of businesses with a common rater.
MOST_SIMILAR_BUSINESSES = _with(
    BASE_CTES
    + """,
deviations AS (SELECT l.user_id, l.business_id, round(l.r - m.m, 9) AS d FROM lookup l JOIN means m ON m.user_id = l.user_id),
lengths AS (SELECT business_id, sqrt(sum(d * d)) AS length FROM deviations GROUP BY business_id HAVING sum(d * d) > 0),
similar_pairs AS (
    SELECT a.business_id, b.business_id AS similar_id, count(*) AS n_common,
           round(sum(a.d * b.d) / (any_value(x.length) * any_value(y.length)), 9) AS similarity
    FROM deviations a JOIN deviations b ON a.user_id = b.user_id AND a.business_id <> b.business_id
    JOIN lengths x ON x.business_id = a.business_id JOIN lengths y ON y.business_id = b.business_id
    GROUP BY a.business_id, b.business_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, n_common DESC, similar_id)::INT AS rank
    FROM similar_pairs WHERE similarity > 0
)""",
    "SELECT business_id, rank, similar_id, n_common, similarity FROM ranked WHERE rank <= 10",
)

# Each requested pair from the user's ratings of all similar businesses.
ITEM_BASED_PREDICTIONS = _with(
    BASE_CTES
    + """,
deviations AS (SELECT l.user_id, l.business_id, round(l.r - m.m, 9) AS d FROM lookup l JOIN means m ON m.user_id = l.user_id),
lengths AS (SELECT business_id, sqrt(sum(d * d)) AS length FROM deviations GROUP BY business_id HAVING sum(d * d) > 0),
similar_pairs AS (
    SELECT a.business_id AS i, b.business_id AS j, round(sum(a.d * b.d) / (any_value(x.length) * any_value(y.length)), 9) AS s
    FROM deviations a JOIN deviations b ON a.user_id = b.user_id AND a.business_id <> b.business_id
    JOIN lengths x ON x.business_id = a.business_id JOIN lengths y ON y.business_id = b.business_id
    GROUP BY a.business_id, b.business_id
),
offsets AS (
    SELECT rq.user_id, rq.business_id, sum(p.s * d.d) / sum(abs(p.s)) AS o
    FROM requests rq JOIN deviations d ON d.user_id = rq.user_id JOIN similar_pairs p ON p.i = rq.business_id AND p.j = d.business_id AND p.s <> 0
    GROUP BY rq.user_id, rq.business_id
)""",
    """SELECT rq.user_id, rq.business_id, least(5.0, greatest(0.0, coalesce(m.m + coalesce(o.o, 0), 0))) AS prediction
FROM requests rq LEFT JOIN means m ON m.user_id = rq.user_id LEFT JOIN offsets o ON o.user_id = rq.user_id AND o.business_id = rq.business_id""",
)

# Every pair of ratings of a business within a day of each other.
CLOSE_RATING_PAIRS = _with(
    BASE_CTES + ", r AS (SELECT DISTINCT review_id, user_id, business_id, reviewed_at AS at FROM t WHERE reviewed_at IS NOT NULL)",
    """SELECT a.business_id, least(a.at, b.at)::DATE AS day, count(*) AS n_pairs
FROM r a JOIN r b ON a.business_id = b.business_id AND a.review_id < b.review_id AND a.user_id <> b.user_id
    AND a.at <= b.at + INTERVAL 24 HOURS AND b.at <= a.at + INTERVAL 24 HOURS
GROUP BY ALL""",
)

# Each business's strongest split of its ratings into earlier and later months.
STRONGEST_MONTHLY_SPLITS = _with(
    BASE_CTES
    + """,
r AS (SELECT business_id, rating, date_trunc('month', reviewed_at)::DATE AS month FROM t WHERE reviewed_at IS NOT NULL),
splits AS (
    SELECT s.business_id, s.month, count(*) FILTER (r.month < s.month) AS n_before, count(*) FILTER (r.month >= s.month) AS n_after,
           avg(r.rating) FILTER (r.month < s.month) AS mean_before, avg(r.rating) FILTER (r.month >= s.month) AS mean_after
    FROM (SELECT DISTINCT business_id, month FROM r) s JOIN r ON r.business_id = s.business_id GROUP BY s.business_id, s.month
)""",
    """SELECT * FROM splits WHERE n_before > 0
QUALIFY row_number() OVER (PARTITION BY business_id
    ORDER BY round(n_before * n_after / (n_before + n_after) * (mean_after - mean_before) ** 2, 9) DESC, month) = 1""",
)

# Lines by how often each export has them.
EXPORT_LINE_CHANGES = """SELECT line, n_old, n_new, CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'repeated' END AS change
FROM (
    SELECT line, count(*) FILTER (old) AS n_old, count(*) FILTER (NOT old) AS n_new
    FROM (SELECT line, true AS old FROM clean_lines UNION ALL SELECT line, false FROM review_lines) GROUP BY line
) WHERE n_old <> n_new"""

QUERIES |= {
    "point_in_time_features": EARLIER_RATINGS,
    "similar_businesses": MOST_SIMILAR_BUSINESSES,
    "item_based_cf": ITEM_BASED_PREDICTIONS,
    "close_rating_pairs": CLOSE_RATING_PAIRS,
    "rating_shifts": STRONGEST_MONTHLY_SPLITS,
    "export_line_changes": EXPORT_LINE_CHANGES,
}


def reference_sql() -> dict[str, str]:
    """Query name to its DuckDB statement."""
    return dict(QUERIES)
