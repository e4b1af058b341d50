"""Apply a change feed of review upserts and deletes, and identify the affected keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.cleaning import clean_reviews
from shelfrank.operators.joins import skew_safe_join
from shelfrank.operators.ordering import top_n_per_group
from shelfrank.operators.review_files import REVIEW_COLUMNS
from shelfrank.sources.scratch import materialize

STORED_COLUMNS = ("review_id", *REVIEW_COLUMNS)
_IS_VALID_EDIT_KIND = "coalesce(edit_kind IN ('upsert', 'delete'), false)"


def unknown_edits(edits: DataFrame) -> DataFrame:
    """Return the edits that are neither upserts nor deletes, deduplicated by ``edit_id``."""
    return edits.filter(f"NOT {_IS_VALID_EDIT_KIND}").dropDuplicates(["edit_id"])


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest valid edit for each review.

    Null timestamps count as earliest, and ties are broken by the highest ``edit_id``.
    """
    latest_first = [F.desc_nulls_last("edited_at"), F.desc("edit_id")]
    latest_edits = top_n_per_group(
        edits.filter(_IS_VALID_EDIT_KIND), ["review_id"], latest_first, 1
    )
    return latest_edits.selectExpr(*STORED_COLUMNS, "edit_kind = 'delete' AS is_delete")


@dataclass(frozen=True)
class EditedReviews:
    """Raw reviews together with their latest edits, as returned by ``get_latest_edits``."""

    raw: DataFrame
    winners: DataFrame

    @classmethod
    def of(cls, raw: DataFrame, edits: DataFrame) -> EditedReviews:
        return cls(raw.select(*STORED_COLUMNS), materialize(get_latest_edits(edits)))

    def upserts(self) -> DataFrame:
        return self.winners.filter("NOT is_delete").drop("is_delete")

    def merged(self) -> DataFrame:
        """Return the raw reviews with upserts and deletes applied."""
        unchanged = skew_safe_join(
            self.raw, self.winners.select("review_id"), "review_id", "left_anti"
        )
        return unchanged.unionByName(self.upserts())

    def before(self) -> DataFrame:
        return clean_reviews(self.raw)

    def after(self) -> DataFrame:
        """Return the valid reviews after applying the edits, which can change a review's validity."""
        return clean_reviews(self.merged())

    def touched(self, *keys: str) -> DataFrame:
        """Return the distinct ``keys`` that gain or lose a valid review. Only these need refreshing."""
        replaced = skew_safe_join(
            self.raw, self.winners.select("review_id"), "review_id", "left_semi"
        )
        changed_reviews = clean_reviews(replaced.unionByName(self.upserts()))
        return materialize(changed_reviews.select(*keys).distinct())

    def after_for(self, affected_keys: DataFrame) -> DataFrame:
        """Return the rows of ``after`` that match ``affected_keys``."""
        return skew_safe_join(
            self.after(), affected_keys, affected_keys.columns, "left_semi"
        )
