"""DuckDB reference SQL for the ``hybrid`` queries."""

from shelfrank.queries.shared_sql import (
    SCORED_BY_COSINE,
    SCORED_BY_NEAREST,
    CONTENT_LISTS,
    VALID_REVIEWS,
    HYBRID_LISTS,
    RATING_MATRIX_CTE,
    MODEL_CTES,
    NEIGHBOUR_LISTS,
    SCORE_COLUMNS,
    blended_scores_sql,
    hybrid_lists_sql,
)

HYBRID_RECOMMENDATIONS = (
    f"WITH {VALID_REVIEWS}, {HYBRID_LISTS} SELECT * FROM hybrid_lists"
)

_REQUESTING_USERS = """(
    SELECT DISTINCT user_id,
        coalesce(anchor_product_id, (SELECT product_id FROM best_rated WHERE rank = 1))
        AS anchor_product_id
    FROM rec_requests LEFT JOIN anchors USING (user_id) WHERE user_id <> '')"""
HYBRID_FOR_REQUESTING_USERS = f"""
WITH {VALID_REVIEWS}, {hybrid_lists_sql(_REQUESTING_USERS)} SELECT * FROM hybrid_lists"""

_WHITESPACE_TRANSLATE_ARGS = "chr(9) || chr(13) || chr(10), '   '"
REPORT_BLOCKS = f"""
WITH {VALID_REVIEWS}, {HYBRID_LISTS},
lines AS (
    SELECT user_id, anchor_product_id, rank, array_to_string(
        [translate(x, {_WHITESPACE_TRANSLATE_ARGS}) FOR x IN [product_id, product_name, category]]
        || [round(round(x, 9)::DECIMAL(38, 9), 6)::VARCHAR FOR x IN [{SCORE_COLUMNS}]], chr(9)) AS line
    FROM hybrid_lists)
SELECT user_id, count(*)::INT AS n_products,
    concat_ws(chr(10),
        'User: ' || translate(user_id, {_WHITESPACE_TRANSLATE_ARGS}),
        'Anchor product: ' || translate(anchor_product_id, {_WHITESPACE_TRANSLATE_ARGS}),
        'Hybrid recommendations:',
        string_agg(line, chr(10) ORDER BY rank),
        repeat('=', 50)) AS block
FROM lines GROUP BY user_id, anchor_product_id"""

RERANKED_REQUESTS = f"""
WITH {SCORED_BY_NEAREST}
SELECT request_id, rank, product_id, product_name, category, {SCORE_COLUMNS}
FROM blended WHERE rank <= coalesce(top_n, 10)"""

RERANKED_BY_COSINE = f"""
WITH {SCORED_BY_COSINE}
SELECT request_id, rank, product_id, {SCORE_COLUMNS} FROM blended WHERE rank <= coalesce(top_n, 10)"""

MULTI_SOURCE_RECOMMENDATIONS = f"""
WITH {VALID_REVIEWS}, {MODEL_CTES}, {RATING_MATRIX_CTE}, {CONTENT_LISTS}, {NEIGHBOUR_LISTS},
gathered AS (
    SELECT user_id, product_id, 'collaborative' AS source FROM neighbour_lists WHERE rank <= 5
    UNION ALL SELECT user_id, product_id, 'content' FROM content_lists
    UNION ALL SELECT user_id, product_id, 'pool' FROM anchors, best_rated WHERE rank <= 50),
offers AS (
    SELECT user_id AS list_id, user_id, anchor_product_id AS target_product_id, product_id,
        list(source ORDER BY source) AS sources
    FROM gathered JOIN anchors USING (user_id) ANTI JOIN seen USING (user_id, product_id)
    GROUP BY ALL),
{blended_scores_sql("true")}
SELECT user_id, rank, product_id, sources, {SCORE_COLUMNS} FROM blended WHERE rank <= 10"""
