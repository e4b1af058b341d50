"""DuckDB reference SQL for the ``evaluation`` queries."""

from shelfrank.queries.shared_sql import (
    SCORED_BY_NEAREST,
    CATALOGUE,
    CONTENT_LISTS,
    VALID_REVIEWS,
    HOLDOUT,
    HYBRID_LISTS,
    RATING_MATRIX_CTE,
    MODEL_LISTS,
    MODEL_SCORE,
    NEIGHBOUR_LISTS,
    MODEL_TERMS,
    JOIN_MODEL_TERMS,
    IS_WITHIN_OUTCOME_WINDOW,
    cosine,
    rank,
)

HOLDOUT_COVERAGE = f"""
WITH {HOLDOUT},
judged AS (
    SELECT user_id, product_id,
        CASE
            WHEN product_id NOT IN (SELECT product_id FROM given) THEN 'unknown_product'
            WHEN relevant.user_id IS NULL THEN 'already_seen'
            ELSE 'recommendable'
        END AS state
    FROM held LEFT JOIN relevant USING (user_id, product_id))
SELECT state, count(user_id) AS n_rows, count(DISTINCT user_id) AS n_users,
    count(DISTINCT product_id) AS n_products,
    count(user_id) / (SELECT nullif(count(*), 0) FROM held) AS share
FROM (SELECT unnest(['unknown_product', 'already_seen', 'recommendable']) AS state)
LEFT JOIN judged USING (state) GROUP BY state"""

RATING_ERRORS = f"""
WITH {HOLDOUT}, {CATALOGUE}, {RATING_MATRIX_CTE}, {NEIGHBOUR_LISTS}, {MODEL_TERMS},
errors AS (
    SELECT unnest(['overall_mean', 'product_mean', 'neighbours', 'saved_model']) AS predictor,
        unnest([middle, avg_rating, cf_score, low + {MODEL_SCORE} * (high - low)]) - rating AS miss
    FROM held LEFT JOIN catalogue USING (product_id)
    LEFT JOIN cf_scores USING (user_id, product_id) {JOIN_MODEL_TERMS}
    CROSS JOIN (SELECT min(rating) AS low, max(rating) AS high, avg(rating) AS middle FROM given))
SELECT predictor, count(miss) AS n_scored, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM (SELECT unnest(['overall_mean', 'product_mean', 'neighbours', 'saved_model']) AS predictor)
LEFT JOIN errors USING (predictor) GROUP BY predictor"""

RANKING_METRICS = f"""
WITH {HOLDOUT}, {HYBRID_LISTS}, {RATING_MATRIX_CTE}, {CONTENT_LISTS}, {NEIGHBOUR_LISTS}, {MODEL_LISTS},
lists AS (
    SELECT 'content' AS recommender, user_id, product_id, rank FROM content_lists
    UNION ALL SELECT 'collaborative', user_id, product_id, rank FROM neighbour_lists
    UNION ALL SELECT 'model', user_id, product_id, rank FROM model_lists
    UNION ALL SELECT 'hybrid', user_id, product_id, rank FROM hybrid_lists),
recommenders AS (SELECT unnest(['content', 'collaborative', 'model', 'hybrid']) AS recommender),
per_user AS (
    SELECT recommender, user_id, count(*) AS n_relevant, count(rank) AS n_hits,
        coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM recommenders CROSS JOIN relevant LEFT JOIN lists USING (recommender, user_id, product_id)
    GROUP BY ALL)
SELECT recommender, count(user_id) AS n_users, avg(n_hits / 10) AS "precision",
    avg(n_hits / n_relevant) AS recall, avg(sign(n_hits)) AS hit_rate,
    avg(gain / list_sum([1 / log2(i + 2) FOR i IN range(least(n_relevant, 10))])) AS ndcg
FROM recommenders LEFT JOIN per_user USING (recommender) GROUP BY recommender"""

POOL_REACH = f"""
WITH {HOLDOUT}, {CATALOGUE},
pools AS (
    SELECT top_k,
        (SELECT count(*)::INT FROM best_rated WHERE rank <= top_k) AS pool_size,
        (SELECT min(avg_rating) FROM best_rated WHERE rank <= top_k) AS min_avg_rating,
        (SELECT count(*) FROM relevant) AS n_pairs,
        (SELECT count(*) FROM relevant JOIN best_rated USING (product_id) WHERE rank <= top_k)
            AS n_reached
    FROM (SELECT unnest([50, 100, 500, 1000, 5000]) AS top_k))
SELECT *, n_reached / nullif(n_pairs, 0) AS reach FROM pools"""

_GRID_SCORE_EXPR = "(cb_tenths * cb_score + ncf_tenths * ncf_score + rating_tenths * rating_score) / 10"
BLEND_SWEEP = f"""
WITH {SCORED_BY_NEAREST},
taken AS (
    SELECT DISTINCT request_id, product_id, true AS is_taken
    FROM blended JOIN given USING (user_id, product_id) WHERE {IS_WITHIN_OUTCOME_WINDOW}),
blends AS (
    SELECT a::INT AS cb_tenths, b::INT AS ncf_tenths, (10 - a - b)::INT AS rating_tenths
    FROM range(11) x(a), range(11) y(b) WHERE a + b <= 10),
ranked AS (
    SELECT request_id, cb_tenths, ncf_tenths, is_taken,
        {rank(_GRID_SCORE_EXPR, "request_id, cb_tenths, ncf_tenths")} AS place
    FROM signals LEFT JOIN taken USING (request_id, product_id) CROSS JOIN blends),
best AS (
    SELECT request_id, cb_tenths, ncf_tenths, min(place) AS place
    FROM ranked WHERE is_taken GROUP BY ALL)
SELECT cb_tenths, ncf_tenths, rating_tenths, count(place) AS n_requests,
    count(*) FILTER (place <= 10) AS n_hits, avg(1 / place) AS mrr
FROM blends LEFT JOIN best USING (cb_tenths, ncf_tenths) GROUP BY ALL"""

PRODUCT_EXPOSURE = f"""
WITH {SCORED_BY_NEAREST},
counts AS (
    SELECT product_id, count(request_id) AS n_offered, count(shown) AS n_shown,
        count(*) FILTER (shown = 1) AS n_first, avg(shown) AS mean_rank
    FROM catalogue
    LEFT JOIN (SELECT *, if(rank <= coalesce(top_n, 10), rank, NULL) AS shown FROM blended)
        USING (product_id)
    GROUP BY product_id)
SELECT *, sum(n_shown) OVER (ORDER BY n_shown DESC, product_id) / nullif(sum(n_shown) OVER (), 0)
    AS cumulative_share
FROM counts"""

LIST_DIVERSITY = f"""
WITH {VALID_REVIEWS}, {HYBRID_LISTS},
listed AS (SELECT user_id, rank, v FROM hybrid_lists JOIN vectors USING (product_id)),
pairs AS (
    SELECT user_id, count(*)::INT AS n_pairs, avg({cosine("a.v", "b.v")}) AS mean_similarity
    FROM listed a JOIN listed b USING (user_id) WHERE a.rank < b.rank GROUP BY user_id)
SELECT user_id, count(*)::INT AS n_products, count(DISTINCT category)::INT AS n_categories,
    count(*) FILTER (cb_score <> 0)::INT AS n_with_content,
    coalesce(n_pairs, 0) AS n_pairs, mean_similarity
FROM hybrid_lists LEFT JOIN pairs USING (user_id) GROUP BY user_id, n_pairs, mean_similarity"""

COVERAGE_AUDIT = f"""
WITH {VALID_REVIEWS},
needed AS (
    SELECT 'product_vectors' AS source, product_id AS id, count(*) AS n FROM given GROUP BY ALL
    UNION ALL SELECT 'product_weights', product_id, count(*) FROM given GROUP BY ALL
    UNION ALL SELECT 'user_weights', user_id, count(*) FROM given GROUP BY ALL),
supplied AS (
    SELECT 'product_vectors' AS source, product_id AS id, embedding FROM product_vectors
    UNION ALL SELECT 'product_weights', product_id, embedding FROM product_weights
    UNION ALL SELECT 'user_weights', user_id, embedding FROM user_weights)
SELECT source, id,
    CASE
        WHEN supplied.id IS NULL THEN 'missing'
        WHEN n IS NULL THEN 'unused'
        WHEN source = 'product_vectors' AND (len(embedding) = 64
            AND len([x FOR x IN embedding IF isfinite(x)]) = 64) IS NOT TRUE THEN 'unusable'
        WHEN len([x FOR x IN embedding IF x <> 0]) = 0 THEN 'zero'
    END AS problem,
    coalesce(n, 0) AS n_reviews
FROM needed FULL JOIN supplied USING (source, id) WHERE problem IS NOT NULL"""
