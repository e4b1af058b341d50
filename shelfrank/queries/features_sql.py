"""DuckDB reference SQL for the ``features`` queries."""

from shelfrank.queries.shared_sql import (
    CATALOGUE,
    ID_CODES_CTE,
    VALID_REVIEWS,
    RATING_MATRIX_CTE,
    SCALED_TARGETS,
    TEXTS,
)

PRODUCT_CATALOGUE = f"WITH {VALID_REVIEWS}, {CATALOGUE} SELECT * FROM catalogue"

PRODUCT_TEXTS = (
    f"WITH {VALID_REVIEWS}, {TEXTS} SELECT *, length(text) AS text_length FROM texts"
)

PRODUCT_TEXT_PARTS = f"""
WITH {VALID_REVIEWS}, {TEXTS}
SELECT product_id, start // 4096 + 1 AS part_no, text[start + 1 : start + 4096] AS part_text,
    length(part_text)::INT AS part_length
FROM (SELECT *, unnest(range(0, length(text), 4096)) AS start FROM texts)"""

CATALOGUE_CONFLICTS = f"""
WITH {VALID_REVIEWS},
fields AS (
    SELECT product_id, review_id, 'product_name' AS field, product_name AS value FROM given
    UNION ALL SELECT product_id, review_id, 'category', category FROM given),
compared AS (
    SELECT *,
        first_value(value) OVER (PARTITION BY product_id, field ORDER BY review_id) AS earliest,
        count(*) OVER (PARTITION BY product_id, field, value) AS frequency
    FROM fields)
SELECT product_id, field, count(DISTINCT value) AS n_values, earliest AS first_value,
    first(value ORDER BY frequency DESC, value) AS usual_value,
    count(*) FILTER (value <> earliest) AS n_differing
FROM compared GROUP BY product_id, field, earliest HAVING n_values > 1"""

RATING_MATRIX = f"WITH {VALID_REVIEWS}, {RATING_MATRIX_CTE} SELECT * FROM matrix"

_PIVOT_EXPRS = ", ".join(
    f"coalesce(avg(rating) FILTER (place = {rank}), 0) AS rating_{rank}"
    for rank in range(1, 11)
)
WIDE_MATRIX = f"""
WITH {VALID_REVIEWS},
places AS (
    SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) AS place
    FROM given GROUP BY product_id)
SELECT user_id, {_PIVOT_EXPRS} FROM given JOIN places USING (product_id) GROUP BY user_id"""

ID_CODES = f"WITH {VALID_REVIEWS}, {ID_CODES_CTE} SELECT * FROM codes"

TRAINING_ROWS = f"""
WITH {VALID_REVIEWS}, {ID_CODES_CTE}, {SCALED_TARGETS}
SELECT review_id, u.code AS user_idx, p.code AS item_idx, target
FROM targets
JOIN codes u ON u.kind = 'user' AND u.id = user_id
JOIN codes p ON p.kind = 'product' AND p.id = product_id"""

USER_HISTORY = f"""
WITH {VALID_REVIEWS}
SELECT user_id, list(product_id ORDER BY review_id) AS product_ids,
    count(DISTINCT product_id) AS n_products
FROM given GROUP BY user_id"""
