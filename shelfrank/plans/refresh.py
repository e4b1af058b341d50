"""Incrementally refresh stored tables after review edits, writing only the changes.

The caller commits, so several tables can be updated atomically and readers see either the old or
the new state. Refreshes are idempotent: nothing is written if nothing has changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scores import score_desc_order, rank_key
from shelfrank.operators.catalogue import product_catalogue
from shelfrank.operators.cleaning import clean_reviews
from shelfrank.operators.codes import build_new_id_codes
from shelfrank.operators.content import (
    N_SIMILAR_PRODUCTS,
    as_similar_products,
    build_product_index,
)
from shelfrank.operators.edits import (
    STORED_COLUMNS,
    EditedReviews,
    unknown_edits,
    get_latest_edits,
)
from shelfrank.operators.embedding import embed_tokens, product_tokens
from shelfrank.operators.joins import skew_safe_join
from shelfrank.operators.matrix import rating_matrix
from shelfrank.operators.nearest import build_index
from shelfrank.operators.ordering import top_n_per_group
from shelfrank.sources.scratch import materialize, materialize_with_metrics
from shelfrank.sources.store import Store


def _diff_by_key(
    old: DataFrame, new: DataFrame, key: Sequence[str], is_changed: Column
) -> tuple[DataFrame, bool]:
    """Return ``old`` and ``new`` structs for each added, removed or changed key, and whether any exist."""
    old = old.selectExpr(*key, "struct(*) AS old")
    new = new.selectExpr(*key, "struct(*) AS new")
    change_type = F.expr(
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' END"
    )
    diff = old.join(new, list(key), "full").withColumn(
        "change", F.coalesce(change_type, F.when(is_changed, "changed"))
    )
    changes, metrics = materialize_with_metrics(
        diff.filter("change IS NOT NULL"), n_rows="count(*)"
    )
    return changes, metrics["n_rows"] > 0


def _sync_table(
    store: Store,
    name: str,
    recomputed: DataFrame,
    affected_keys: DataFrame,
    is_changed: Column,
) -> DataFrame:
    """Upsert or delete the stored rows for ``affected_keys`` to match ``recomputed``; return the changes."""
    key_columns = affected_keys.columns
    stored = store.read(name).join(affected_keys, key_columns, "left_semi")
    changes, has_changes = _diff_by_key(stored, recomputed, key_columns, is_changed)
    if has_changes:
        upserts = changes.filter("new IS NOT NULL").select("new.*")
        deletes = changes.filter("new IS NULL")
        store.upsert(name, upserts, key_columns, delete=deletes)
    return changes


def _mean_differs(column: str) -> Column:
    return rank_key(f"old.{column}") != rank_key(f"new.{column}")


def _quarantine_invalid_edits(store: Store, edits: DataFrame) -> None:
    invalid_edits = unknown_edits(edits)
    if "unknown_edits" in store:
        invalid_edits = invalid_edits.join(
            store.read("unknown_edits"), "edit_id", "left_anti"
        )
    if not invalid_edits.isEmpty():
        store.append("unknown_edits", invalid_edits)


def merge_edits(store: Store, edits: DataFrame) -> DataFrame:
    """Merge ``edits`` into the raw ``reviews`` table; return ``(review_id, change)`` per upsert.

    Updates preserve columns that are not part of an edit, such as timestamps. Edits of an
    unknown type are quarantined in ``unknown_edits``.
    """
    _quarantine_invalid_edits(store, edits)
    reviews = store.read("reviews")
    latest_edits = materialize(get_latest_edits(edits))
    stored = (
        skew_safe_join(
            reviews, latest_edits.select("review_id"), "review_id", "left_semi"
        )
        .groupBy("review_id")
        .agg(F.expr("count(*) AS n_stored"), F.expr("any_value(struct(*)) AS stored"))
    )
    matches_stored = " AND ".join(
        f"stored.{name} <=> {name}" for name in STORED_COLUMNS
    )
    flagged_edits, metrics = materialize_with_metrics(
        latest_edits.join(stored, "review_id", "left").selectExpr(
            "*",
            f"if(is_delete, n_stored IS NULL, n_stored <=> 1 AND {matches_stored}) AS is_in_force",
        ),
        n_pending="count_if(NOT is_in_force)",
    )
    if metrics["n_pending"]:
        pending = flagged_edits.filter("NOT is_in_force")
        passthrough_columns = [
            F.col("stored")[name].alias(name)
            for name in reviews.drop(*STORED_COLUMNS).columns
        ]
        upserts = pending.filter("NOT is_delete").select(
            *STORED_COLUMNS, *passthrough_columns
        )
        store.upsert(
            "reviews", upserts, ["review_id"], delete=pending.filter("is_delete")
        )
    return flagged_edits.filter("NOT is_delete").selectExpr(
        "review_id", "if(n_stored IS NULL, 'inserted', 'updated') AS change"
    )


def refresh_catalogue(store: Store, edited: EditedReviews) -> DataFrame:
    """Recompute the ``catalogue`` rows of affected products; return ``(product_id, change)``."""
    affected_keys = edited.touched("product_id")
    is_changed = _mean_differs("avg_rating") | F.expr(
        "(old.product_name, old.category, old.n_reviews) "
        "<> (new.product_name, new.category, new.n_reviews)"
    )
    recomputed = product_catalogue(edited.after_for(affected_keys))
    return _sync_table(
        store, "catalogue", recomputed, affected_keys, is_changed
    ).select("product_id", "change")


def refresh_rating_matrix(store: Store, edited: EditedReviews) -> DataFrame:
    """Recompute the affected ``rating_matrix`` cells; return those added, removed or with a new mean."""
    affected_keys = edited.touched("user_id", "product_id")
    is_changed = _mean_differs("rating") | F.expr("old.n_reviews <> new.n_reviews")
    changes = _sync_table(
        store,
        "rating_matrix",
        rating_matrix(edited.after_for(affected_keys)),
        affected_keys,
        is_changed,
    )
    return changes.filter(
        F.expr("change <> 'changed'") | _mean_differs("rating")
    ).selectExpr(
        "user_id",
        "product_id",
        "old.rating AS old_rating",
        "new.rating AS new_rating",
        "change",
    )


def refresh_product_vectors(
    store: Store, edited: EditedReviews, vocabulary: DataFrame
) -> DataFrame:
    """Recompute the ``product_vectors`` whose tokens changed; return ``(product_id, change)``.

    The table must come from ``embed_products``, which includes a digest of each product's tokens.
    """
    affected_keys = edited.touched("product_id")
    stored = store.read("product_vectors").select("product_id", "text_digest")
    changes, has_changes = _diff_by_key(
        stored.join(affected_keys, "product_id", "left_semi"),
        product_tokens(edited.after_for(affected_keys)),
        ["product_id"],
        F.expr("old.text_digest <> new.text_digest"),
    )
    if has_changes:
        embeddings = embed_tokens(
            changes.filter("new IS NOT NULL").select("new.*"), vocabulary
        )
        store.upsert(
            "product_vectors",
            embeddings,
            ["product_id"],
            delete=changes.filter("new IS NULL"),
        )
    return changes.select("product_id", "change")


def extend_id_codes(store: Store, edited: EditedReviews) -> DataFrame:
    """Append codes for ids introduced by the edits to ``id_codes``; return the new codes."""
    new_codes, metrics = materialize_with_metrics(
        build_new_id_codes(store.read("id_codes"), clean_reviews(edited.upserts())),
        n_ids="count(*)",
    )
    if metrics["n_ids"]:
        store.append("id_codes", new_codes)
    return new_codes


def replace_changed_lists(
    store: Store, name: str, recommendations: DataFrame, group_key: str
) -> DataFrame:
    """Overwrite each stored list whose products or ranks differ from ``recommendations``.

    Returns the entries that are 'added', 'removed' or 'moved', with their old and new rank. Each
    list is aggregated into one row for comparison, and only changed lists are exploded again.
    """
    recommendations = materialize(recommendations)
    entries = F.expr("sort_array(collect_list(struct(product_id, rank))) AS entries")
    aggregated = [
        df.groupBy(group_key).agg(entries) for df in (store.read(name), recommendations)
    ]
    changes, has_changes = _diff_by_key(
        *aggregated, [group_key], F.expr("old.entries <> new.entries")
    )
    if has_changes:
        changed_keys = changes.select(group_key)
        store.upsert(
            name,
            recommendations.join(changed_keys, group_key, "left_semi"),
            [group_key],
            delete=changed_keys,
        )
    old_ranks, new_ranks = (
        f"coalesce(map_from_entries({side}.entries), map())" for side in ("old", "new")
    )
    rank_pairs = f"map_zip_with({old_ranks}, {new_ranks}, (id, a, b) -> named_struct('old_rank', a, 'new_rank', b))"
    change_type = "CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'removed' ELSE 'moved' END"
    return (
        changes.selectExpr(group_key, f"explode({rank_pairs}) AS (product_id, ranks)")
        .select(group_key, "product_id", "ranks.*")
        .filter("NOT old_rank <=> new_rank")
        .withColumn("change", F.expr(change_type))
    )


def refresh_similar_products(
    store: Store, vectors: DataFrame, top_n: int = N_SIMILAR_PRODUCTS
) -> DataFrame:
    """Update ``similar_products`` for the current catalogue in ``vectors``; return the changes.

    Only new products and lists that lost an entry need a full catalogue search. Other lists can
    only be improved by a new product, so they are searched against the new products alone.
    """
    stored = store.read("similar_products")
    index = build_product_index(vectors)
    current_products = index.vectors.selectExpr(
        "id AS product_id", "true AS is_present"
    )
    target_status = (
        skew_safe_join(stored, current_products, "product_id", "left")
        .groupBy(F.expr("target_product_id AS id"))
        .agg(F.expr("count(is_present) = count(*) AS is_intact"))
    )
    flagged_vectors = materialize(index.vectors.join(target_status, "id", "left"))
    queries = flagged_vectors.selectExpr(
        "id AS query_id", "vector", f"{top_n} AS depth", "is_intact"
    )
    recomputed = as_similar_products(
        index.search(queries.filter("is_intact IS NOT TRUE"))
    )

    new_product_index = build_index(
        flagged_vectors.filter("is_intact IS NULL"), "id", "vector"
    )
    new_candidates = as_similar_products(
        new_product_index.search(queries.filter("is_intact"))
    )
    intact_targets = flagged_vectors.filter("is_intact").selectExpr(
        "id AS target_product_id"
    )
    candidates = stored.join(
        intact_targets, "target_product_id", "left_semi"
    ).unionByName(new_candidates)
    reranked = top_n_per_group(
        candidates.drop("rank"),
        ["target_product_id"],
        score_desc_order("cb_score"),
        top_n,
    )
    return replace_changed_lists(
        store, "similar_products", recomputed.unionByName(reranked), "target_product_id"
    )
