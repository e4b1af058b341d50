import pytest

from shelfrank.llm.__main__ import main
from tests.support import data_dir


def test_writes_query_result_and_prints_output_path(spark, tmp_path, capsys):
    main(["chat_windows", data_dir("sf0.001"), str(tmp_path)])
    windows = spark.read.parquet(capsys.readouterr().out.strip())
    turns = spark.read.parquet(f"{data_dir('sf0.001')}/conversations.parquet")
    assert windows.selectExpr("sum(n_turns)").first()[0] == turns.count()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SystemExit, match="pages.parquet"):
        main(["page_texts", str(tmp_path), str(tmp_path / "output")])
