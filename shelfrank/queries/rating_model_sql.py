"""DuckDB reference SQL for the ``rating_model`` queries."""

from shelfrank.queries.shared_sql import (
    CATALOGUE,
    VALID_REVIEWS,
    MODEL_LISTS,
    MODEL_SCORE,
    MODEL_TERMS,
    JOIN_MODEL_TERMS,
    rank,
)

PAIR_SCORES = f"""
WITH {VALID_REVIEWS}, {CATALOGUE}, {MODEL_TERMS}
SELECT user_id, product_id, {MODEL_SCORE} AS ncf_score FROM seen {JOIN_MODEL_TERMS}"""

RANKED_CATALOGUE = f"""
WITH {MODEL_TERMS},
busiest AS (
    SELECT user_id, user_term FROM rec_requests JOIN user_terms USING (user_id)
    GROUP BY user_id, user_term ORDER BY count(DISTINCT request_id) DESC, user_id LIMIT 1),
scored AS (SELECT user_id, product_id, {MODEL_SCORE} AS ncf_score FROM busiest, product_terms)
SELECT *, {rank("ncf_score")}::BIGINT AS rank FROM scored"""

TOP_UNSEEN = f"WITH {VALID_REVIEWS}, {CATALOGUE}, {MODEL_TERMS}, {MODEL_LISTS} SELECT * FROM model_lists"
