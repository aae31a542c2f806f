import pytest

from parcelyard.cli import main
from tests.support import sheet_rows, values


def test_lists_queries_and_writes_query_output(spark, small_tables, tmp_path, capsys):
    main(["list"])
    assert "total_units" in capsys.readouterr().out
    main(["query", small_tables, "total_units", "--out", f"{tmp_path}/totals"])
    assert "units" in spark.read.parquet(f"{tmp_path}/totals").columns


def test_stream_processes_existing_files_in_tables_directory(spark, tmp_path):
    sheet_rows(spark, *[{"order_id": "a"}] * 2).write.parquet(
        f"{tmp_path}/order_lines.parquet"
    )
    main(["stream", str(tmp_path), f"{tmp_path}/out", "duplicate-alerts"])
    assert spark.read.parquet(f"{tmp_path}/out/alerts").first().copies == 2


@pytest.mark.usefixtures("spark")
def test_ship_exits_with_error_for_date_without_sheets(small_tables, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["ship", small_tables, str(tmp_path), "--days", "1999-01-01"])
    assert "no order sheet" in capsys.readouterr().err
