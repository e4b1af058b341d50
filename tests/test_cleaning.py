"""Tests for reading and cleaning raw reviews. All records are synthetic; many are deliberately malformed."""

import pytest

from shelfrank.functions.parsing import parse_count
from shelfrank.operators.cleaning import (
    MissingColumnsError,
    clean_reviews,
    get_rejected_reviews,
    with_review_ids,
)
from shelfrank.sources.inputs import SCHEMAS, read_reviews, read_table
from tests.support import assert_same_rows, make_df, make_raw_review

DIRTY_CSV = """user_id,product_id,rating,review_content,product_name,category,rating_count
u1,007,4.5,"says ""fine"", then
a new line",Cable,Tech|Cables,"24,269"
"u2,u3",p2,4,two users,Lamp,Home,10
u4,p2,bad,junk rating,Lamp,Home,10
u5,p2,,no rating,Lamp,Home,10
u6,p2,nan,NaN rating,Lamp,Home,10
u7,p2,3,,Lamp,,2K
u8,p3,0,NA,Café mug,Home,1.5K
u9,p3,5,a\\b,Café mug,Home,
,p3,2,no user,Café mug,Home,1
"""


@pytest.fixture
def dirty(spark, tmp_path):
    (tmp_path / "reviews.csv").write_text(DIRTY_CSV, encoding="utf-8")
    return read_reviews(spark, str(tmp_path))


def test_preserves_text_and_casts_types_for_valid_rows(dirty):
    assert_same_rows(
        clean_reviews(dirty),
        [
            (
                "u1",
                "007",
                4.5,
                'says "fine", then\na new line',
                "Cable",
                "Tech|Cables",
                24269.0,
            ),
            ("u7", "p2", 3.0, "", "Lamp", "", 2000.0),
            ("u8", "p3", 0.0, "NA", "Café mug", "Home", 1500.0),
            ("u9", "p3", 5.0, "a\\b", "Café mug", "Home", None),
        ],
    )


def test_invalid_rows_are_rejected_with_reason(dirty):
    assert_same_rows(
        get_rejected_reviews(dirty).select("user_id", "reason"),
        [
            ("u2,u3", "several_users"),
            ("u4", "bad_rating"),
            ("u5", "missing_rating"),
            ("u6", "bad_rating"),
            (None, "missing_user"),
        ],
    )


def test_accepts_only_finite_decimal_ratings(spark):
    valid = {
        " 4 ": 4.0,
        "+5": 5.0,
        "3e0": 3.0,
        "-1": -1.0,
        ".5": 0.5,
        "4.": 4.0,
        "04": 4.0,
        "9": 9.0,
    }
    invalid = [
        "nan",
        "inf",
        "4d",
        "4f",
        "4,5",
        "４",
        "1e999",
        "4\n",
        "0x4",
        ".",
        ":",
        "/",
        None,
    ]
    rows = [
        make_raw_review(1, "u", "p", text, product_name=text)
        for text in [*valid, *invalid]
    ]
    cleaned = clean_reviews(make_df(spark, SCHEMAS["reviews"], rows))
    assert_same_rows(cleaned.select("product_name", "rating"), list(valid.items()))


def test_parse_count_handles_k_suffix_in_default_and_literal_modes(spark):
    cases = [("7,252", 7252.0, 7252.0), (" 3K ", 3000.0, 3000.0), ("1.4K", 1400.0, 1.4)]
    cases += [
        (invalid, None, None) for invalid in ["", "K", "3k", "1.2M", "1.", "-3", None]
    ]
    texts = make_df(spark, "text string, a double, b double", cases)
    parsed = texts.select(
        "text", parse_count("text"), parse_count("text", literal_k=True)
    )
    assert_same_rows(parsed, cases, tolerance=0)


def test_cleans_typed_input(spark):
    schema = (
        "user_id bigint, product_id int, rating double, review_content string, "
        "product_name string, category string, rating_count double"
    )
    rows = [
        (1, 2, 4.5, None, "Mug", "Home", 1e7),
        (1, 2, float("nan"), "", "", "", None),
    ]
    assert_same_rows(
        clean_reviews(make_df(spark, schema, rows)),
        [("1", "2", 4.5, "", "Mug", "Home", 1e7)],
    )


def test_error_lists_missing_columns(spark):
    incomplete_df = make_df(
        spark, "user_id string, product_id string, rating string, category string", []
    )
    with pytest.raises(MissingColumnsError, match="review_content, product_name"):
        clean_reviews(incomplete_df)


@pytest.mark.parametrize("source", ["/no/such/folder", "table:no_such_table"])
def test_error_identifies_missing_source(spark, source):
    with pytest.raises(FileNotFoundError, match=source):
        read_reviews(spark, source)


def test_reads_reviews_from_catalog_table(spark, dirty):
    dirty.createOrReplaceTempView("exported")
    assert read_reviews(spark, "table:exported").count() == 9


def test_generated_review_ids_are_unique_and_independent_of_row_order(dirty):
    duplicated_df = dirty.union(dirty)
    df_with_ids = with_review_ids(duplicated_df)
    assert sorted(row.review_id for row in df_with_ids.collect()) == list(range(1, 19))
    assert_same_rows(
        df_with_ids, with_review_ids(duplicated_df.orderBy("rating").repartition(5))
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, awkward_dir, capsys):
    clean_reviews(read_table(spark, awkward_dir, "reviews")).select("rating").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<user_id:string,product_id:string,rating:string>" in plan
    assert "Not(StringContains(user_id,,))" in plan
