from parcelyard.llm.cli import main
from tests.llm.support import documents
from tests.llm.test_archives import HTTP_HEADERS, build_arc_file, record
from tests.support import values


def test_writes_query_result_to_parquet(spark, tmp_path):
    documents(spark, ["the", None]).write.parquet(f"{tmp_path}/documents.parquet")
    main(["token_counts", str(tmp_path), f"{tmp_path}/counts"])
    assert values(
        spark.read.parquet(f"{tmp_path}/counts"), "n_bytes", "n_tokens", by="doc_id"
    ) == [(3, 1), (0, 0)]


def test_converts_arc_archives_to_warc(spark, tmp_path):
    (tmp_path / "a.arc").write_bytes(
        build_arc_file(1, record("http://a.example/", HTTP_HEADERS))
    )
    main(["convert_archives", str(tmp_path), f"{tmp_path}/new"])
    assert (tmp_path / "new/a.warc.gz").exists()
