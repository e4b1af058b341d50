"""Content-based recommendation pipelines that find similar products from raw reviews or a product table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.catalogue import product_catalogue, with_product_details
from shelfrank.operators.cleaning import clean_reviews, require_columns, with_review_ids
from shelfrank.operators.content import (
    N_SIMILAR_PRODUCTS,
    build_product_index,
    similar_products,
)
from shelfrank.operators.embedding import TextEncoder, encode_texts, product_embeddings
from shelfrank.sources.scratch import materialize
from shelfrank.sources.store import Store

_PRODUCT_DETAIL_TYPES = {
    "product_name": "string",
    "category": "string",
    "avg_rating": "double",
}


def _write_similar_products(
    vectors: DataFrame,
    products: DataFrame,
    output: str,
    top_n: int,
    recall: float | None,
) -> Store:
    store = Store(vectors.sparkSession, output)
    recommendations = similar_products(
        build_product_index(store.replace("product_vectors", vectors), recall), top_n
    )
    store.replace(
        "similar_products",
        with_product_details(recommendations, products, "avg_rating"),
    )
    store.publish()
    return store


def recommend_similar_products(
    raw_reviews: DataFrame,
    encoder: TextEncoder,
    output: str,
    top_n: int = N_SIMILAR_PRODUCTS,
    recall: float | None = None,
) -> Store:
    """Write ``product_vectors`` from the reviews, and each product's ``top_n`` ``similar_products``.

    The search is exact by default. Set ``recall`` to run an approximate search with that target recall.
    """
    reviews = clean_reviews(with_review_ids(raw_reviews))
    return _write_similar_products(
        product_embeddings(reviews, encoder),
        product_catalogue(reviews),
        output,
        top_n,
        recall,
    )


def recommend_by_column(
    df: DataFrame,
    text_column: str,
    encoder: TextEncoder,
    output: str,
    top_n: int = N_SIMILAR_PRODUCTS,
    recall: float | None = None,
) -> Store:
    """Like ``recommend_similar_products``, but embed one product column, such as a description.

    If ``df`` has a ``user_id`` column, it is treated as reviews and aggregated into a catalogue first.
    Otherwise it is used as the product table: rows with a null ``product_id`` are dropped, products are
    deduplicated by keeping the row whose text sorts last, and missing detail columns are set to null.
    """
    products = (
        product_catalogue(clean_reviews(with_review_ids(df)))
        if "user_id" in df.columns
        else df
    )
    require_columns(products, ["product_id", text_column])
    detail_exprs = [
        name if name in products.columns else f"{dtype}(NULL) AS {name}"
        for name, dtype in _PRODUCT_DETAIL_TYPES.items()
    ]
    max_entry = F.expr(
        f"max(struct(`{text_column}` AS text, {', '.join(detail_exprs)})) AS entry"
    )
    grouped = products.filter("product_id IS NOT NULL").groupBy(
        F.expr("string(product_id) AS product_id")
    )
    products = materialize(grouped.agg(max_entry).select("product_id", "entry.*"))
    return _write_similar_products(
        encode_texts(products, encoder), products, output, top_n, recall
    )
