"""Queries for product text embeddings and content-based recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.vectors import is_valid_vector, is_zero_vector
from shelfrank.operators import content, embedding
from shelfrank.operators.catalogue import with_product_details
from shelfrank.operators.clustering import cluster_vectors
from shelfrank.operators.nearest import APPROXIMATE_RECALL
from shelfrank.plans.content import recommend_by_column, recommend_similar_products
from shelfrank.queries.dataset import VECTOR_SIZE, Dataset

_N_CLUSTERS = 20


def embed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each product's text as the mean of its pretrained token vectors."""
    dataset = Dataset(spark, data_dir)
    vectors = embedding.embed_products(dataset.reviews, dataset.table("token_vectors"))
    return (
        dataset.publish(product_vectors=vectors)
        .read("product_vectors")
        .drop("text_digest")
    )


def content_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's five most similar products, using embeddings built from the raw reviews."""
    dataset = Dataset(spark, data_dir)
    store = recommend_similar_products(
        dataset.raw_reviews, dataset.table("token_vectors"), dataset.output
    )
    return store.read("similar_products")


def content_by_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's five most similar products, using product names only."""
    dataset = Dataset(spark, data_dir)
    store = recommend_by_column(
        dataset.raw_reviews,
        "product_name",
        dataset.table("token_vectors"),
        dataset.output,
    )
    return store.read("similar_products")


def similar_products_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's five most similar products, using exact search over the precomputed vectors."""
    dataset = Dataset(spark, data_dir)
    return content.similar_products(dataset.index_of(dataset.reviews))


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours per product, probing only the closest index cells."""
    dataset = Dataset(spark, data_dir)
    return content.similar_products(
        dataset.index_of(dataset.reviews, APPROXIMATE_RECALL)
    )


def similar_products_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return similar products for each 'more like this' request, with catalogue details."""
    dataset = Dataset(spark, data_dir)
    recommendations = content.get_similar_products_for_requests(
        dataset.index_of(dataset.catalogue), dataset.table("rec_requests")
    )
    return with_product_details(recommendations, dataset.catalogue, "avg_rating")


def content_user_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten unreviewed products most similar to each user's favourite."""
    dataset = Dataset(spark, data_dir)
    return content.recommend_by_content(
        dataset.index_of(dataset.reviews), dataset.reviews
    )


def cluster_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to 20 clusters by their precomputed vectors, and save the centroids."""
    dataset = Dataset(spark, data_dir)
    is_valid_nonzero = is_valid_vector("embedding", VECTOR_SIZE) & ~is_zero_vector(
        "embedding"
    )
    vectors = (
        dataset.table("product_vectors").filter(is_valid_nonzero).toDF("id", "vector")
    )
    clustering = cluster_vectors(vectors, _N_CLUSTERS)
    dataset.publish(cluster_centres=clustering.centres)
    return clustering.members.withColumnRenamed("id", "product_id")
