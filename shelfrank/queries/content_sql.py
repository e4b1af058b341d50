"""Reference DuckDB SQL for the ``content`` queries."""

from shelfrank.queries.shared_sql import (
    CATALOGUE,
    CONTENT_LISTS,
    TEXTS_AND_EMBEDDINGS,
    TEXT_EMBEDDINGS,
    VALID_REVIEWS,
    NEAREST_PRODUCTS,
    REQUESTS,
    VECTORS,
)

PRODUCT_EMBEDDINGS = f"WITH {VALID_REVIEWS}, {TEXTS_AND_EMBEDDINGS} SELECT * EXCLUDE (tokens) FROM embedded"

_TOP_FIVE_NEAREST = f"""
vectors AS (SELECT product_id, embedding AS v FROM embedded), {NEAREST_PRODUCTS}
SELECT target_product_id, rank, product_id, product_name, category, avg_rating, cb_score
FROM nearest_products JOIN catalogue USING (product_id) WHERE rank <= 5"""

SIMILAR_BY_TEXT = (
    f"WITH {VALID_REVIEWS}, {CATALOGUE}, {TEXTS_AND_EMBEDDINGS}, {_TOP_FIVE_NEAREST}"
)

SIMILAR_BY_NAME = f"""
WITH {VALID_REVIEWS}, {CATALOGUE}, texts AS (SELECT product_id, product_name AS text FROM catalogue),
{TEXT_EMBEDDINGS}, {_TOP_FIVE_NEAREST}"""

SIMILAR_PRODUCTS = f"""
WITH {VALID_REVIEWS}, {VECTORS}, {NEAREST_PRODUCTS} SELECT * FROM nearest_products WHERE rank <= 5"""

SIMILAR_FOR_REQUESTS = f"""
WITH {VALID_REVIEWS}, {CATALOGUE}, {VECTORS}, {NEAREST_PRODUCTS}, {REQUESTS}
SELECT request_id, rank, product_id, product_name, category, avg_rating, cb_score
FROM requests JOIN nearest_products USING (target_product_id) JOIN catalogue USING (product_id)
WHERE rank <= coalesce(top_n, 5)"""

SIMILAR_TO_FAVOURITES = f"""
WITH {VALID_REVIEWS}, {CATALOGUE}, {VECTORS}, {NEAREST_PRODUCTS}, {CONTENT_LISTS} SELECT * FROM content_lists"""
