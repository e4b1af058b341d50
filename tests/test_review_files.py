"""Tests for ingesting CSV exports with per-file headers. All files are synthetic, many deliberately malformed."""

import csv
import io
import random
import re

import pytest

from shelfrank.functions.csv_text import parse_csv_fields, split_csv_records
from shelfrank.operators.cleaning import REQUIRED_COLUMNS
from shelfrank.plans.ingest import load_review_files
from shelfrank.queries import preparation
from shelfrank.session import MAX_WHOLE_FILE_BYTES
from shelfrank.sources.inputs import SCHEMAS, read_reviews, read_table
from shelfrank.sources.store import Store
from shelfrank.streaming.ingest import start_file_ingest
from tests.support import assert_same_rows, data_dir, make_df, settings

HEADER = ",".join(REQUIRED_COLUMNS)
FILES = {
    1: f'{HEADER},rating_count\nu1,007,4,"two\r\n\r\nlines, ""quoted""",14" pan,a\\,"1,200"\n',
    2: '﻿\r\n"category",extra,rating,product_id,user_id,product_name,review_content\r\n'
    "\r\nHome,x,5,p2, U2 ,,\r\nHome,x,5,p2, U2 ,,",
    3: f'{HEADER}\nu3,p3,4,short\nu3,p3,4,a,b,c,long\n"u3,u4",p3,4,a,b,c\nu3,p3,4,a,b,"cut\nu3,p3,4,a,b,c\n',
    4: "User_ID,product_id, rating,review_content,product_name,category\nu4,p4,4,a,b,c\n",
    5: f"{HEADER}\n",
    6: "﻿\n\n",
    7: None,
}


@pytest.fixture
def files(spark):
    return make_df(
        spark,
        SCHEMAS["review_files"],
        [(n, f"{n}.csv", text) for n, text in FILES.items()],
    )


def test_each_file_is_loaded_once_using_its_own_header(files, tmp_path):
    load_review_files(files.filter("file_id <= 3"), str(tmp_path))
    store = load_review_files(files, str(tmp_path))
    assert_same_rows(
        store.read("reviews"),
        [(1, "u1", "007", 4.0, 'two\r\n\r\nlines, "quoted"', '14" pan', "a\\", 1200.0)]
        + [(2, " U2 ", "p2", 5.0, "", "", "Home", None)] * 2,
    )
    assert_same_rows(
        store.read("skipped_records").select("file_id", "record_no", "reason"),
        [
            (3, 1, "field_count"),
            (3, 2, "field_count"),
            (3, 3, "several_users"),
            (3, 4, "unclosed_quote"),
            (4, 1, "missing_columns"),
        ],
    )
    assert_same_rows(
        store.read("files").drop("file_name"),
        [
            (1, "ok", [], 1, 0, 1),
            (2, "ok", [], 2, 0, 2),
            (3, "ok", [], 4, 3, 0),
            (4, "missing_columns", ["user_id", "rating"], 1, 0, 0),
            (5, "ok", [], 0, 0, 0),
            (6, "empty", list(REQUIRED_COLUMNS), 0, 0, 0),
            (7, "empty", list(REQUIRED_COLUMNS), 0, 0, 0),
        ],
    )


def test_unclosed_quote_spanning_records_is_quarantined(spark, tmp_path):
    text = f'{HEADER}\nu1,p1,4,"open,b,c\nu2,p2,5,"fine",b,c\nu3,p3,3,a,b,c\n'
    store = load_review_files(
        make_df(spark, SCHEMAS["review_files"], [(1, "a.csv", text)]), str(tmp_path)
    )
    assert_same_rows(store.read("reviews").select("user_id"), [("u3",)])
    assert_same_rows(
        store.read("skipped_records").select("reason"), [("unclosed_quote",)]
    )


def test_directory_is_ingested_incrementally(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    for file_id, expected_count in ((1, 1), (2, 3)):
        (input_dir / f"{file_id}.csv").write_bytes(FILES[file_id].encode())
        start_file_ingest(spark, str(input_dir), output_dir).awaitTermination()
        assert read_reviews(spark, output_dir).count() == expected_count
    with pytest.raises(FileNotFoundError, match="nowhere"):
        start_file_ingest(spark, str(tmp_path / "nowhere"), output_dir)


@pytest.mark.parametrize(
    "whole_bytes", ["1000000", "100"], ids=["whole", "some in blocks"]
)
def test_directory_ingest_matches_table_ingest(spark, files, tmp_path, whole_bytes):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    for file_id, text in FILES.items():
        (input_dir / f"{file_id}.csv").write_bytes((text or "").encode())
    with settings(
        spark,
        {MAX_WHOLE_FILE_BYTES: whole_bytes, "spark.sql.files.maxPartitionBytes": "50"},
    ):
        start_file_ingest(
            spark, str(input_dir), str(tmp_path / "folder")
        ).awaitTermination()
    stores = Store(spark, str(tmp_path / "folder")), load_review_files(
        files, str(tmp_path / "table")
    )
    for table in ("files", "reviews", "skipped_records"):
        actual, expected = (
            store.read(table).drop("file_id").toArrow() for store in stores
        )
        assert_same_rows(actual, expected)


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(1)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        "$1",
        " ",
        "a",
        "é",
        "\U0001f600",
    ]
    records = [
        ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in "abc"]
        for _ in range(2000)
    ]
    records.append(['long "field", ' * 50_000, "x" * 500_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    parsed = (
        make_df(spark, "text string", [(buffer.getvalue(),)])
        .select(split_csv_records("text").alias("records"))
        .selectExpr("posexplode(records) AS (number, record)")
        .select("number", parse_csv_fields("record"))
    )
    assert_same_rows(parsed, list(enumerate(records)))


def test_sample_file_ingest_matches_python_csv_reader(spark):
    input_dir = data_dir("sf0.01")
    expected_reviews, expected_counts = [], []
    for file in read_table(spark, input_dir, "review_files").collect():
        text = (file.csv_text or "").removeprefix("﻿")
        header, *records = [
            row for row in csv.reader(io.StringIO(text, newline="")) if row
        ] or [[]]
        terminated_records = records[:-1] if text.count('"') % 2 else records
        well_formed_rows = [
            dict(zip(header, row))
            for row in terminated_records
            if len(row) == len(header)
        ]
        valid_rows = [
            (
                file.file_id,
                row["user_id"],
                row["product_id"],
                float(row["rating"]),
                row["review_content"],
            )
            for row in well_formed_rows
            if set(REQUIRED_COLUMNS) <= set(header)
            and re.fullmatch("[^,]+", row["user_id"])
            and row["product_id"]
            and re.fullmatch(
                r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[0-9])? *", row["rating"]
            )
        ]
        expected_reviews += valid_rows
        expected_counts.append(
            (
                file.file_id,
                len(records),
                len(records) - len(well_formed_rows),
                len(valid_rows),
            )
        )
    loaded = preparation.ingest_review_files(spark, input_dir)
    assert_same_rows(loaded.select(loaded.columns[:5]), expected_reviews)
    assert_same_rows(
        preparation.check_review_files(spark, input_dir).drop(
            "status", "missing_columns"
        ),
        expected_counts,
    )
