import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc

from parcelyard.filesystem import TemporaryFolder, exists
from parcelyard.functions.paths import safe_name, unescape_name
from parcelyard.operators.groups import ROWS_PER_TASK
from parcelyard.scratch import (
    CHECKPOINT_DIR,
    keeping_only_result,
    scratch_scope,
    staged,
    apply_staged_steps,
)
from parcelyard.sinks.file_task import store_lines
from parcelyard.sinks.files import FileTree, csv_files, with_extra_columns
from parcelyard.sinks.tables import PartitionedTable
from parcelyard.sources.csv_files import read_csv
from parcelyard.sources.folders import FileSet
from tests.support import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    to_multiset,
    configured,
    read_csv_records,
    read_file_contents,
    get_file_mtimes,
    make_df,
    values,
)

SCHEMA = "day date, key string, value int"


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Fuzz with characters that stress CSV quoting, escaping and encoding.
    rng = random.Random(0)
    texts = [
        "".join(rng.choices('",\\\n\r \t#a中📦', k=rng.randrange(6)))
        for _ in range(400)
    ]
    rows = [
        ("f", rng.choice([None, *texts]), rng.choice([None, *texts]), str(n))
        for n in range(3_000)
    ]
    headers = {"a": "A, quoted", "b": "乙", "n": "n"}
    input_df = make_df(spark, "file string, a string, b string, n string", rows)
    FileTree(spark, str(tmp_path)).write(
        csv_files(input_df, ["file"], col("file"), ["n"], headers)
    )

    result_df = read_csv(FileSet(spark, str(tmp_path)), headers, keep_empty_text=True)
    assert to_multiset(result_df.select(*headers)) == to_multiset(
        row[1:] for row in rows
    )
    expected_records = [
        [cell or "" for cell in row[1:]] for row in sorted(rows, key=lambda r: r[3])
    ]
    assert read_csv_records(tmp_path / "f.csv") == [
        list(headers.values()),
        *expected_records,
    ]


def test_chunked_write_preserves_file_names_and_contents(spark, tmp_path):
    rows = [
        ("big" if n % 10 else "small", n, [(f"only {n % 10 > 0}", str(n))])
        for n in range(200)
    ]
    rows = make_df(spark, "file string, n int, extra map<string,string>", rows)
    files = with_extra_columns(
        csv_files(rows, ["file"], col("file"), [desc("n")], {"n": "n"})
    )
    unchunked_dir = tmp_path / "whole"
    chunked_dir = tmp_path / "a b%"
    FileTree(spark, str(unchunked_dir)).write(files)
    with configured(spark, {ROWS_PER_TASK: 50}):
        FileTree(spark, str(chunked_dir)).write(files)
    assert read_file_contents(chunked_dir) == read_file_contents(unchunked_dir)
    assert read_csv_records(chunked_dir / "big.csv") == [
        ["n", "only True"],
        *([str(n)] * 2 for n in range(199, 0, -1) if n % 10),
    ]


def test_failed_task_publishes_no_partial_file_and_retry_completes(tmp_path):
    first_batch = pa.record_batch({"path": ["a.txt", "b.txt"], "line": ["1\n", "2\n"]})
    second_batch = pa.record_batch({"path": ["b.txt"], "line": ["3\n"]})

    def fail_after_first_batch():
        yield first_batch
        raise ConnectionError

    with pytest.raises(ConnectionError):
        list(store_lines(tmp_path.as_uri(), b"", fail_after_first_batch()))
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["a.txt"]
    list(store_lines(tmp_path.as_uri(), b"", [first_batch, second_batch]))
    assert [path.read_text() for path in sorted(tmp_path.glob("[!.]*"))] == [
        "1\n",
        "2\n3\n",
    ]


def test_path_is_set_only_on_first_row_of_each_file(spark, tmp_path, monkeypatch):
    df = make_df(spark, "file string, n int", [("ab"[n % 2], n) for n in range(10)])
    captured_dfs = []
    map_in_arrow = type(df).mapInArrow
    monkeypatch.setattr(
        type(df),
        "mapInArrow",
        lambda lines_df, *args: captured_dfs.append(lines_df)
        or map_in_arrow(lines_df, *args),
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        FileTree(spark, str(tmp_path)).write(
            csv_files(df, ["file"], col("file"), ["n"], {"n": "n"})
        )
    assert [path.read_text() for path in sorted(tmp_path.iterdir())] == [
        "n\n0\n2\n4\n6\n8\n",
        "n\n1\n3\n5\n7\n9\n",
    ]
    assert to_multiset(captured_dfs[0].select("path")) == {
        ("a.csv",): 1,
        ("b.csv",): 1,
        (None,): 8,
    }


def test_safe_names_are_unique_not_hidden_and_length_limited(spark):
    reversible = ["a/b", "a%2Fb", "..", "_a", "a+b c", "x.part=1", "中\n文", "a\\*?{}"]
    texts = [*reversible, "", "长" * 300, "长" * 301]
    name_col = safe_name(col("text"))
    df = make_df(spark, "row_id int, text string", enumerate(texts))
    names, unescaped = zip(
        *values(df.withColumns({"a": name_col, "b": unescape_name(name_col)}), "a", "b")
    )
    assert len(set(names)) == len(texts)
    assert all(
        name[0] not in "._" and "/" not in name and len(name.encode()) <= 220
        for name in names
    )
    assert list(unescaped[: len(reversible)]) == reversible


def test_replace_overwrites_only_target_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, ["day"])
    assert table.read().isEmpty()
    table.replace(
        make_df(spark, SCHEMA, [(day, "a", 1) for day in (MONDAY, TUESDAY, WEDNESDAY)])
    )
    original_mtimes = get_file_mtimes(tmp_path / f"day={WEDNESDAY}")

    target_partitions_df = make_df(spark, "day date", [(MONDAY,), (TUESDAY,)])
    table.replace(make_df(spark, SCHEMA, [(MONDAY, "b", 2)]), target_partitions_df)
    assert to_multiset(table.read()) == to_multiset(
        [(MONDAY, "b", 2), (WEDNESDAY, "a", 1)]
    )
    assert get_file_mtimes(tmp_path / f"day={WEDNESDAY}") == original_mtimes


def test_upsert_interrupted_after_delete_recovers_without_data_loss(
    spark, tmp_path, monkeypatch
):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, ["day"])
    table.upsert(make_df(spark, SCHEMA, [(MONDAY, "a", 1), (MONDAY, None, 1)]), ["key"])
    original_replace = PartitionedTable.replace

    def delete_then_fail(self, rows):
        original_replace(self, rows.limit(0), covering=rows)
        raise KeyboardInterrupt

    updates_df = make_df(spark, SCHEMA, [(MONDAY, None, 2)])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartitionedTable, "replace", delete_then_fail)
        table.upsert(updates_df, ["key"])
    assert table.read().isEmpty()

    table.upsert(updates_df, ["key"])
    assert to_multiset(table.read()) == to_multiset(
        [(MONDAY, "a", 1), (MONDAY, None, 2)]
    )


def test_staging_writes_to_session_checkpoint_dir(spark, tmp_path):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {CHECKPOINT_DIR: str(tmp_path)}):
            files = staged(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_staging_does_not_set_checkpoint_dir_when_unset(spark, monkeypatch):
    monkeypatch.setattr(
        "parcelyard.scratch.CHECKPOINT_DIR", "spark.parcelyard.neverSet"
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", pytest.fail)
    assert staged(spark.range(3)).count() == 3


def test_staged_steps_delete_intermediate_files(spark):
    intermediate_files = []

    @keeping_only_result
    def increment_id(df):
        intermediate_files.extend([*df.inputFiles(), *staged(df).inputFiles()])
        return df.select((col("id") + 1).alias("id"))

    assert apply_staged_steps(spark.range(1), [increment_id] * 3).collect() == [(3,)]
    assert intermediate_files and not any(
        exists(spark, file) for file in intermediate_files
    )


def test_scratch_scope_deletes_only_its_own_staged_files(spark, tmp_path):
    outer_df = staged(spark.range(3))
    with scratch_scope():
        scoped_files = staged(outer_df).inputFiles()
    assert not any(exists(spark, file) for file in scoped_files)
    assert outer_df.count() == 3
    with pytest.raises(FileExistsError):
        TemporaryFolder(spark, str(tmp_path))
