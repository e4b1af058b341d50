"""DuckDB SQL equivalents of the final tables produced by ``streams``."""

from shelfrank.queries.shared_sql import (
    SCORED_BY_NEAREST,
    CATALOGUE,
    VALID_REVIEWS,
    MODEL_SCORE,
    SCORE_COLUMNS,
    SCALED_TARGETS,
    MODEL_TERMS,
    JOIN_MODEL_TERMS,
    IS_WITHIN_OUTCOME_WINDOW,
    utc_date_sql,
)

INGESTED_REVIEWS = f"""
WITH {VALID_REVIEWS}
SELECT DISTINCT review_id, user_id, product_id, rating, review_content, reviewed_at,
    {utc_date_sql("loaded_at")} AS load_date
FROM given"""

CATALOGUE_WITH_POOL = f"""
WITH {VALID_REVIEWS}, {CATALOGUE}
SELECT * EXCLUDE (rank), if(rank <= 500, rank, NULL) AS pool_rank FROM best_rated"""

USER_STATE = f"""
WITH {VALID_REVIEWS}
SELECT user_id, list_sort(list(DISTINCT product_id)) AS seen_ids,
    first(product_id ORDER BY rating DESC, product_id) AS anchor_product_id,
    max(rating) AS anchor_rating, max(reviewed_at) AS last_reviewed_at
FROM given GROUP BY user_id"""

DAILY_RATINGS = f"""
WITH {VALID_REVIEWS}
SELECT product_id, {utc_date_sql("reviewed_at")} AS review_date,
    count(*) FILTER (NOT is_late) AS n_reviews,
    avg(rating) FILTER (NOT is_late) AS avg_rating,
    count(*) FILTER (is_late) AS n_too_late
FROM (SELECT *, epoch_us(loaded_at) - epoch_us(reviewed_at) > 604800000000 AS is_late FROM given)
WHERE reviewed_at IS NOT NULL GROUP BY ALL"""

DAILY_MODEL_ERROR = f"""
WITH {VALID_REVIEWS}, {SCALED_TARGETS}, {MODEL_TERMS},
scored AS (SELECT *, {MODEL_SCORE} AS score FROM targets {JOIN_MODEL_TERMS})
SELECT {utc_date_sql("loaded_at")} AS load_date, count(score) AS n_scored,
    count(*) - count(score) AS n_unscored, avg((score - target) ^ 2) AS mse,
    avg(score) AS mean_score, avg(target) FILTER (score IS NOT NULL) AS mean_target
FROM scored GROUP BY ALL"""

REQUEST_RESPONSES = f"""
WITH {SCORED_BY_NEAREST}
SELECT request_id, rank, product_id, {SCORE_COLUMNS} FROM blended WHERE rank <= coalesce(top_n, 10)"""

REQUEST_OUTCOMES = f"""
WITH {VALID_REVIEWS}
SELECT DISTINCT request_id, review_id, user_id, product_id, rating,
    (epoch_us(reviewed_at) - epoch_us(requested_at)) // 1000000 AS delay_seconds
FROM rec_requests JOIN given USING (user_id)
WHERE list_contains(candidates, product_id) AND {IS_WITHIN_OUTCOME_WINDOW}"""
