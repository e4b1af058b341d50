"""DuckDB reference SQL for the ``refresh`` queries, comparing full builds before and after the edits."""

from shelfrank.queries.shared_sql import (
    CATALOGUE,
    ID_CODES_CTE,
    TEXTS_AND_EMBEDDINGS,
    VALID_REVIEWS,
    VALID_REVIEWS_AFTER_EDITS,
    HYBRID_LISTS,
    RATING_MATRIX_CTE,
    MERGED,
    NEAREST_PRODUCTS,
    VECTORS,
)


def _before_and_after_ctes(query: str) -> str:
    return f"""
    WITH earlier AS (WITH {VALID_REVIEWS}, {query}), later AS (WITH {VALID_REVIEWS_AFTER_EDITS}, {query})"""


MERGED_REVIEWS = f"WITH {MERGED} SELECT * FROM merged"

REFRESHED_CATALOGUE = f"""{_before_and_after_ctes(f"{CATALOGUE} FROM catalogue")}
SELECT product_id, b.product_name, b.category, b.avg_rating, coalesce(b.n_reviews, 0) AS n_reviews,
    CASE
        WHEN a.n_reviews IS NULL THEN 'added'
        WHEN b.n_reviews IS NULL THEN 'removed'
        WHEN (a.product_name, a.category, a.n_reviews, round(a.avg_rating, 9))
            = (b.product_name, b.category, b.n_reviews, round(b.avg_rating, 9)) THEN 'same'
        ELSE 'changed'
    END AS change
FROM earlier a FULL JOIN later b USING (product_id)"""

CHANGED_CELLS = f"""{_before_and_after_ctes(f"{RATING_MATRIX_CTE} FROM matrix")}
SELECT user_id, product_id, a.rating AS old_rating, b.rating AS new_rating,
    CASE WHEN a.rating IS NULL THEN 'added' WHEN b.rating IS NULL THEN 'removed' ELSE 'changed' END
    AS change
FROM earlier a FULL JOIN later b USING (user_id, product_id)
WHERE round(a.rating, 9) IS DISTINCT FROM round(b.rating, 9)"""

REFRESHED_EMBEDDINGS = f"""{_before_and_after_ctes(f"{TEXTS_AND_EMBEDDINGS} FROM embedded")}
SELECT product_id,
    CASE WHEN a.tokens IS NULL THEN 'added' WHEN a.tokens = b.tokens THEN 'same' ELSE 'changed' END
    AS change,
    b.embedding
FROM later b LEFT JOIN earlier a USING (product_id)"""

REFRESHED_SIMILAR_PRODUCTS = f"""
{_before_and_after_ctes(f"{VECTORS}, {NEAREST_PRODUCTS} FROM nearest_products WHERE rank <= 5")}
SELECT target_product_id, b.rank, product_id, b.cb_score, a.rank AS old_rank
FROM later b LEFT JOIN earlier a USING (target_product_id, product_id)"""

EXTENDED_CODES = f"""{_before_and_after_ctes(f"{ID_CODES_CTE} FROM codes")}
SELECT *, false AS is_new FROM earlier
UNION ALL
SELECT kind, id,
    (SELECT count(*) FROM earlier a WHERE a.kind = later.kind)
        + row_number() OVER (PARTITION BY kind ORDER BY id) - 1,
    true
FROM later ANTI JOIN earlier USING (kind, id)"""

CHANGED_RECOMMENDATIONS = f"""{_before_and_after_ctes(f"{HYBRID_LISTS} FROM hybrid_lists")}
SELECT user_id, product_id, a.rank AS old_rank, b.rank AS new_rank,
    CASE WHEN a.rank IS NULL THEN 'added' WHEN b.rank IS NULL THEN 'removed' ELSE 'moved' END
    AS change
FROM earlier a FULL JOIN later b USING (user_id, product_id)
WHERE a.rank IS DISTINCT FROM b.rank"""
