"""Reference DuckDB SQL for the ``candidates`` queries."""

from shelfrank.queries.shared_sql import CATALOGUE, VALID_REVIEWS

ANCHOR_PRODUCTS = f"""
WITH {VALID_REVIEWS}, {CATALOGUE}
SELECT *, false AS is_fallback FROM anchors
UNION
SELECT user_id,
    (SELECT product_id FROM best_rated WHERE rank = 1),
    (SELECT avg_rating FROM best_rated WHERE rank = 1),
    true
FROM rec_requests ANTI JOIN anchors USING (user_id) WHERE user_id <> ''"""

POPULAR_POOL = f"""
WITH {VALID_REVIEWS}, {CATALOGUE}
SELECT rank, product_id, avg_rating, n_reviews FROM best_rated WHERE rank <= 500"""

CANDIDATES_WITH_HISTORY = f"""
WITH {VALID_REVIEWS}, {CATALOGUE},
pooled AS (SELECT user_id, product_id FROM anchors, best_rated WHERE rank <= 50)
SELECT user_id, product_id,
    seen.user_id IS NOT NULL AS in_history, pooled.user_id IS NOT NULL AS in_pool
FROM seen FULL JOIN pooled USING (user_id, product_id)"""
