"""Tests for reading large CSV files in blocks, using synthetic records that are hard to split."""

import csv
import random

import pytest
from pyspark.errors import SparkRuntimeException

from shelfrank.operators.cleaning import MissingColumnsError, clean_reviews
from shelfrank.session import MAX_WHOLE_FILE_BYTES
from shelfrank.sources.review_csv import read_review_csv
from tests.support import assert_same_rows, settings

SMALL_BLOCKS_CONF = {
    MAX_WHOLE_FILE_BYTES: "1",
    "spark.sql.files.maxPartitionBytes": "700",
}


@pytest.mark.parametrize("conf", [{}, SMALL_BLOCKS_CONF], ids=["whole", "in blocks"])
def test_records_round_trip_across_block_boundaries(spark, tmp_path, conf):
    rng = random.Random(2)
    tokens = ['"', ",", "\n", "\n\n", "\r\n", '",\n"', "\\", " ", "#", "text", "é"]
    expected = []
    for name, line_end, encoding in (
        ("a.csv", "\n", "utf-8"),
        ("b.csv", "\r\n", "utf-8-sig"),
    ):
        rows = [
            (f"{n:04}", *("".join(rng.choices(tokens, k=4)) for _ in "ab"))
            for n in range(400)
        ]
        rows.insert(100, ("long", "a line, in a field\n" * 150, "end"))
        with open(tmp_path / name, "w", newline="", encoding=encoding) as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [("id", "some text", "more"), *rows]
            )
            file.write(f'{line_end}stray,14" pan,{line_end}last,"no line end",x')
        expected += [*rows, ("stray", '14" pan', None), ("last", "no line end", "x")]
    with settings(spark, conf):
        actual = read_review_csv(spark, str(tmp_path))
        assert actual.columns == ["id", "some text", "more"]
        assert_same_rows(actual, expected)


def test_mismatched_header_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,text\n1,first\n")
    (tmp_path / "b.csv").write_text("text,id\nx,2\n")
    with settings(spark, SMALL_BLOCKS_CONF), pytest.raises(
        SparkRuntimeException, match="header differs"
    ):
        read_review_csv(spark, str(tmp_path)).collect()


def test_unnamed_column_gets_default_name_and_empty_file_fails_validation(
    spark, tmp_path
):
    (tmp_path / "indexed.csv").write_text(",text\n0,first\n")
    (tmp_path / "empty.csv").write_text("")
    assert read_review_csv(spark, str(tmp_path)).first().asDict() == {
        "_c0": "0",
        "text": "first",
    }
    with pytest.raises(MissingColumnsError):
        clean_reviews(read_review_csv(spark, str(tmp_path / "empty.csv")))


@pytest.mark.parametrize("conf", [{}, SMALL_BLOCKS_CONF], ids=["whole", "in blocks"])
@pytest.mark.parametrize(
    ("records", "fault"),
    [
        ("2,good, sturdy,Lamp\n3,x,y\n", "not 3 fields"),
        ("2,short\n", "not 3 fields"),
        ('2,"cut off,Lamp\n3,x,y\n4,x,y\n', "not closed"),
        ('2,"cut off,Lamp\n3,"quoted",y\n', "not closed"),
    ],
)
def test_malformed_record_error_includes_record_number_and_file(
    spark, tmp_path, conf, records, fault
):
    (tmp_path / "a.csv").write_text(f"id,text,name\n1,fine,Lamp\n{records}")
    with settings(spark, conf), pytest.raises(
        SparkRuntimeException, match=f"{fault} in record 2 of .*a.csv"
    ):
        read_review_csv(spark, str(tmp_path)).select("id").collect()
