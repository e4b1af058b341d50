"""DuckDB reference SQL for the ``preparation`` queries."""

from shelfrank.queries.shared_sql import (
    VALID_REVIEWS,
    IS_NUMERIC_RATING,
    parse_count_sql,
)

CLEAN_REVIEWS = f"""
WITH {VALID_REVIEWS} SELECT * REPLACE ({parse_count_sql("rating_count")} AS rating_count) FROM given"""

REJECTED_REVIEWS = f"""
SELECT review_id, user_id, product_id, rating,
    CASE
        WHEN coalesce(user_id, '') = '' THEN 'missing_user'
        WHEN coalesce(product_id, '') = '' THEN 'missing_product'
        WHEN contains(user_id, ',') THEN 'several_users'
        WHEN coalesce(trim(rating, ' '), '') = '' THEN 'missing_rating'
        WHEN NOT {IS_NUMERIC_RATING} THEN 'bad_rating'
    END AS reason
FROM reviews WHERE reason IS NOT NULL"""

RATING_COUNTS = f"""
SELECT raw_count, count(*) AS n_rows,
    {parse_count_sql("raw_count")} AS rating_count,
    {parse_count_sql("raw_count", thousands="000")} AS literal_count
FROM (SELECT coalesce(rating_count, '') AS raw_count FROM reviews) GROUP BY raw_count"""

REVIEW_SUMMARY = f"""
WITH {VALID_REVIEWS}
SELECT (SELECT count(*) FROM reviews) AS n_rows,
    count(*) AS n_valid,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT product_id) AS n_products,
    count(DISTINCT (user_id, product_id)) AS n_cells,
    min(rating) AS min_rating,
    max(rating) AS max_rating,
    if(n_users > 100, 'stratified', 'random') AS split_kind,
    n_valid > 0 AS can_train
FROM given"""
