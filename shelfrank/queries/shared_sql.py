"""Shared common table expressions (CTEs) for the DuckDB reference queries.

They are deliberately brute force (all pairs, full windows) so that they share no optimizations with
the Spark plans they validate. Most read from the ``given`` CTE, which holds the valid input reviews.
"""


def valid_reviews_sql(raw_table: str) -> str:
    """Return a query that selects the valid reviews from ``raw_table``."""
    return f"""
    SELECT * REPLACE (
        TRY_CAST(rating AS DOUBLE) AS rating,
        coalesce(review_content, '') AS review_content,
        coalesce(product_name, '') AS product_name,
        coalesce(category, '') AS category)
    FROM {raw_table}
    WHERE user_id <> '' AND product_id <> '' AND NOT contains(user_id, ',') AND {IS_NUMERIC_RATING}"""


def parse_count_sql(column: str, thousands: str = "e3") -> str:
    cleaned = f"trim(replace({column}, ',', ''), ' ')"
    return f"""CASE WHEN regexp_full_match({cleaned}, '[0-9]+([.][0-9]+)?K?')
        THEN TRY_CAST(replace({cleaned}, 'K', '{thousands}') AS DOUBLE) END"""


def cosine(left: str, right: str) -> str:
    return f"""coalesce(list_dot_product({left}, {right}) / nullif(
        sqrt(list_dot_product({left}, {left})) * sqrt(list_dot_product({right}, {right})), 0), 0)"""


def rank(
    score_expr: str, partition_by: str = "", tie_breaker: str = "product_id"
) -> str:
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    return f"row_number() OVER ({partition_clause} ORDER BY round({score_expr}, 9) DESC, {tie_breaker})::INT"


def utc_date_sql(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


IS_NUMERIC_RATING = """coalesce(
    regexp_full_match(trim(rating, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(rating AS DOUBLE)), false)"""

IS_WITHIN_OUTCOME_WINDOW = (
    "epoch_us(reviewed_at) - epoch_us(requested_at) BETWEEN 0 AND 604800000000"
)

VALID_REVIEWS = f"given AS ({valid_reviews_sql('reviews')})"

HOLDOUT = f"""
holdout AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY review_id DESC)
        <= count(*) OVER (PARTITION BY user_id) // 5 AS held_out
    FROM ({valid_reviews_sql("reviews")})),
given AS (FROM holdout WHERE NOT held_out),
held AS (FROM holdout WHERE held_out),
relevant AS (SELECT user_id, product_id FROM held EXCEPT SELECT user_id, product_id FROM given)"""

_STORED_COLUMNS = "review_id, user_id, product_id, rating, review_content, product_name, category, rating_count"
MERGED = f"""
winners AS (
    FROM review_edits WHERE edit_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1),
merged AS (
    SELECT {_STORED_COLUMNS}, 'kept' AS change FROM reviews ANTI JOIN winners USING (review_id)
    UNION ALL
    SELECT {_STORED_COLUMNS}, if(review_id IN (SELECT review_id FROM reviews), 'updated', 'inserted')
    FROM winners WHERE edit_kind = 'upsert')"""

VALID_REVIEWS_AFTER_EDITS = f"{MERGED}, given AS ({valid_reviews_sql('merged')})"

CATALOGUE = f"""
catalogue AS (
    SELECT product_id,
        arg_min(product_name, review_id) AS product_name,
        arg_min(category, review_id) AS category,
        avg(rating) AS avg_rating,
        count(*) AS n_reviews
    FROM given GROUP BY product_id),
best_rated AS (SELECT {rank("avg_rating")} AS rank, * FROM catalogue),
seen AS (SELECT DISTINCT user_id, product_id FROM given),
anchors AS (
    SELECT user_id,
        first(product_id ORDER BY rating DESC, product_id) AS anchor_product_id,
        max(rating) AS anchor_rating
    FROM given GROUP BY user_id)"""

RATING_MATRIX_CTE = """
matrix AS (
    SELECT user_id, product_id, avg(rating) AS rating, count(*) AS n_reviews
    FROM given GROUP BY user_id, product_id)"""

ID_CODES_CTE = """
codes AS (
    SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS code
    FROM (SELECT 'user' AS kind, user_id AS id FROM given
        UNION SELECT 'product', product_id FROM given))"""

SCALED_TARGETS = """
targets AS (
    SELECT *, coalesce(
        (rating - min(rating) OVER ()) / nullif(max(rating) OVER () - min(rating) OVER (), 0),
        0.5) AS target
    FROM given)"""

TEXTS = """
texts AS (
    SELECT product_id,
        string_agg(review_content, ' ' ORDER BY review_id) || ' ' || arg_min(category, review_id)
        AS text
    FROM given GROUP BY product_id)"""

# Unicode lowercases a dotted capital I to two code points, but DuckDB's lower() does not.
TEXT_EMBEDDINGS = r"""
tokens AS (
    SELECT product_id, [
        lower(replace(word, 'İ', 'i' || chr(775)))
        FOR word IN regexp_extract_all(text, '[\pL\pN]+')[:512]] AS tokens
    FROM texts),
known AS (
    SELECT product_id, list(embedding::DOUBLE[]) AS found
    FROM (SELECT product_id, unnest(tokens) AS token FROM tokens) JOIN token_vectors USING (token)
    GROUP BY product_id),
embedded AS (
    SELECT product_id, tokens, len(tokens)::INT AS n_tokens, coalesce(len(found), 0)::INT AS n_known,
        [coalesce(list_avg([v[i] FOR v IN found]), 0) FOR i IN range(1, 33)] AS embedding
    FROM tokens LEFT JOIN known USING (product_id))"""
TEXTS_AND_EMBEDDINGS = f"{TEXTS}, {TEXT_EMBEDDINGS}"

VECTORS = """
vectors AS (
    SELECT product_id, embedding::DOUBLE[] AS v
    FROM product_vectors SEMI JOIN given USING (product_id)
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64)"""

NEAREST_PRODUCTS = f"""
cosines AS (
    SELECT a.product_id AS target_product_id, b.product_id, {cosine("a.v", "b.v")} AS cb_score
    FROM vectors a JOIN vectors b ON a.product_id <> b.product_id),
nearest_products AS (
    SELECT target_product_id, {rank("cb_score", "target_product_id")} AS rank, product_id, cb_score
    FROM cosines)"""

MODEL_TERMS = """
layer AS (FROM layer_weights WHERE layer_name = 'output'),
user_terms AS (
    SELECT user_id,
        list_dot_product(embedding::DOUBLE[], w_user::DOUBLE[]) + bias::DOUBLE AS user_term
    FROM user_weights, layer),
product_terms AS (
    SELECT product_id, list_dot_product(embedding::DOUBLE[], w_item::DOUBLE[]) AS product_term
    FROM product_weights, layer)"""

MODEL_SCORE = "1 / (1 + exp(-(user_term + product_term)))"
JOIN_MODEL_TERMS = (
    "LEFT JOIN user_terms USING (user_id) LEFT JOIN product_terms USING (product_id)"
)

CONTENT_LISTS = f"""
content_lists AS (
    SELECT user_id, anchor_product_id, {rank("cb_score", "user_id")} AS rank, product_id, cb_score
    FROM anchors JOIN cosines ON anchor_product_id = target_product_id
    ANTI JOIN seen USING (user_id, product_id)
    QUALIFY rank <= 10)"""

MODEL_LISTS = f"""
model_lists AS (
    SELECT user_id, {rank("product_term", "user_id")} AS rank, product_id, {MODEL_SCORE} AS ncf_score
    FROM user_terms CROSS JOIN product_terms
    SEMI JOIN catalogue USING (product_id) ANTI JOIN seen USING (user_id, product_id)
    QUALIFY rank <= 10)"""

NEIGHBOUR_LISTS = f"""
active AS (
    SELECT user_id, embedding::DOUBLE[] AS v FROM user_weights SEMI JOIN given USING (user_id)),
circles AS (
    SELECT a.user_id,
        arg_min(b.user_id, (-round({cosine("a.v", "b.v")}, 9), b.user_id), 10) AS neighbour_ids
    FROM active a JOIN active b ON a.user_id <> b.user_id GROUP BY a.user_id),
circle_sums AS (
    SELECT c.user_id, product_id, sum(rating) AS total
    FROM (SELECT user_id, unnest(neighbour_ids) AS neighbour_id FROM circles) c
    JOIN matrix ON matrix.user_id = neighbour_id GROUP BY ALL),
cf_scores AS (
    SELECT user_id, product_id, coalesce(total, 0) / len(neighbour_ids) AS cf_score
    FROM circles CROSS JOIN (SELECT product_id FROM catalogue)
    LEFT JOIN circle_sums USING (user_id, product_id)),
neighbour_lists AS (
    SELECT user_id, {rank("cf_score", "user_id")} AS rank, product_id, cf_score
    FROM cf_scores ANTI JOIN (FROM matrix WHERE rating > 0) USING (user_id, product_id)
    QUALIFY rank <= 10)"""

REQUESTS = "requests AS (SELECT DISTINCT * FROM rec_requests)"

REQUEST_CANDIDATES = f"""{REQUESTS},
offers AS (
    SELECT request_id AS list_id, * EXCLUDE (candidates), len(candidates) AS n_listed,
        unnest(list_distinct(candidates)) AS product_id
    FROM requests)"""


def blended_scores_sql(content_predicate: str) -> str:
    """Return CTEs that rank ``offers`` as ``blended``. Content scores are 0 unless ``content_predicate`` holds."""
    return f"""
    signals AS (
        SELECT offers.*, product_name, category,
            coalesce(if({content_predicate}, near.cb_score, 0), 0) AS cb_score,
            avg_rating / if(max(avg_rating) OVER offered > 0, max(avg_rating) OVER offered, 1)
                AS rating_score,
            coalesce({MODEL_SCORE}, 0) AS ncf_score
        FROM offers JOIN catalogue USING (product_id) {JOIN_MODEL_TERMS}
        LEFT JOIN nearest_products near USING (target_product_id, product_id)
        WINDOW offered AS (PARTITION BY list_id)),
    blended AS (
        SELECT *, {rank("score", "list_id")} AS rank
        FROM (SELECT *, 0.4 * cb_score + 0.3 * ncf_score + 0.3 * rating_score AS score FROM signals))"""


SCORE_COLUMNS = "score, cb_score, rating_score, ncf_score"
MODEL_CTES = f"{CATALOGUE}, {VECTORS}, {NEAREST_PRODUCTS}, {MODEL_TERMS}"
SCORED_BY_NEAREST = f"{VALID_REVIEWS}, {MODEL_CTES}, {REQUEST_CANDIDATES}, {blended_scores_sql('near.rank <= n_listed')}"
SCORED_BY_COSINE = (
    f"{VALID_REVIEWS}, {MODEL_CTES}, {REQUEST_CANDIDATES}, {blended_scores_sql('true')}"
)


def hybrid_lists_sql(users_table: str) -> str:
    """Return CTEs that build ``hybrid_lists`` for ``users_table(user_id, anchor_product_id)``."""
    return f"""{MODEL_CTES},
    offers AS (
        SELECT user_id AS list_id, user_id, anchor_product_id AS target_product_id, product_id,
            count(*) OVER (PARTITION BY user_id) AS n_listed
        FROM {users_table} CROSS JOIN (SELECT product_id FROM best_rated WHERE rank <= 50)
        ANTI JOIN seen USING (user_id, product_id)),
    {blended_scores_sql("near.rank <= n_listed")},
    hybrid_lists AS (
        SELECT user_id, target_product_id AS anchor_product_id, rank, product_id,
            product_name, category, {SCORE_COLUMNS}
        FROM blended WHERE rank <= 10)"""


HYBRID_LISTS = hybrid_lists_sql("anchors")
