import bz2
import gzip
from dataclasses import dataclass
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from crosscut import storage
from crosscut.plans import genes, staff, streams
from crosscut.sources import delimited, lines
from crosscut.sources.batch_log import BatchLog, UpsertTable
from crosscut.sources.files import TextFiles
from crosscut.sources.libsvm import parse_libsvm
from crosscut.sources.sinks import FolderSink, for_each_row
from crosscut.sources.tables import from_records
from tests.awkward_tables import FILE_NAMES
from tests.helpers import to_multiset, collect_rows, settings, write_tables


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_paths_are_under_shared_root(spark):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "file:/shared/application"
    )
    conf = {"spark.checkpoint.dir": "/shared/"}
    session = SimpleNamespace(
        sparkContext=context, conf=conf, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert storage.new_scratch_path(session, "model").startswith("file:/shared/model-")


def test_scratch_folder_is_deleted_recursively_on_exit(spark):
    with storage.scratch_folder(spark, "trial") as folder:
        storage.touch(spark, f"{folder}/file")
    assert not storage.exists(spark, folder) and storage.exists(
        spark, storage.get_shared_root(spark)
    )


def test_from_records_accepts_tuples_mappings_and_dataclasses(spark):
    @dataclass
    class Pet:
        name: str
        age: int

    pets_df = from_records(
        spark,
        [("a", None), {"age": 2, "name": "b"}, Pet("c", 3)],
        "name string, age int",
    )
    assert collect_rows(pets_df) == [("a", None), ("b", 2), ("c", 3)]


def test_headerless_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product('a ,"\\\n\r#', repeat=length)
    ]
    rows = list(zip(texts, reversed(texts)))
    actual = delimited.round_trip_headerless(
        from_records(spark, rows, "a string, b string"), f"{tmp_path}/out"
    )
    assert to_multiset(actual) == to_multiset(
        (first or None, second or None) for first, second in rows
    )


@pytest.mark.parametrize("content", ["1,2\n", "1,2,3,4\n"])
def test_wrong_column_count_raises_despite_column_pruning(spark, tmp_path, content):
    (tmp_path / "good.csv").write_text("1,2,3\n" * 5)
    (tmp_path / "wrong.csv").write_text(content)
    with pytest.raises(Exception, match="Expected 3 columns in .*wrong.csv"):
        delimited.read_headerless(spark, str(tmp_path), ["a", "b", "c"]).select(
            "a"
        ).collect()


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize(
    "content", ["1,a,ACGT\n2,b,ACGA\n", "1,a,x,ACGT\n2,b,ACGA\n3,c,y,CGTT\n"]
)
def test_record_with_missing_fields_raises_even_if_filtered_out(
    spark, tmp_path, content, multi_line
):
    (tmp_path / "genes.csv").write_text(content)
    with pytest.raises(Exception, match="Expected 4 columns"):
        genes.best_match_in_files(spark, str(tmp_path), multi_line).collect()


def test_reads_file_with_inferred_schema(spark, tmp_path):
    (tmp_path / "rows").write_text(
        'n,n,a.b,note,none\n007,1,.5,"x,y"\n\n-3,9999999999,5.,1,,extra\n'
    )
    (tmp_path / "bare").write_text("a;b\n")
    df = delimited.read_inferred(spark, f"{tmp_path}/rows")
    header_only_df = delimited.read_inferred(spark, f"{tmp_path}/bare", ";")
    assert df.dtypes == [
        ("n", "int"),
        ("n", "bigint"),
        ("a.b", "double"),
        ("note", "string"),
        ("none", "string"),
    ]
    assert collect_rows(df) == [
        (7, 1, 0.5, "x,y", None),
        (-3, 9999999999, 5.0, "1", None),
    ]
    assert (
        header_only_df.dtypes == [("a", "string"), ("b", "string")]
        and header_only_df.isEmpty()
    )


def test_load_validated_keeps_rejected_lines_with_file_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'Name,Age\nAda,+7\n\nName,Age\n"Bo, Jr.",\nCy,7.0\nDi\n'
    )
    result = delimited.load_validated(
        TextFiles.in_folder(spark, str(tmp_path)).marked_lines(),
        "name string, age int",
        f"{tmp_path}/out",
    )
    assert to_multiset(result.accepted) == to_multiset([("Ada", 7), ("Bo, Jr.", None)])
    errors_by_line = {
        "Name,Age": "invalid age",
        "Cy,7.0": "invalid age",
        "Di": "wrong number of fields",
    }
    assert to_multiset(result.rejected) == to_multiset(
        ("a.csv", *error) for error in errors_by_line.items()
    )


def test_only_first_line_is_header_when_file_spans_partitions(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text("head\n" + "row\nhead\n" * 200)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 500,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        },
    ):
        actual = to_multiset(TextFiles.in_folder(spark, str(tmp_path)).marked_lines())
    expected_per_file = {("head", True): 1, ("head", False): 200, ("row", False): 200}
    assert actual == {
        (name, *line): count
        for name in "ab"
        for line, count in expected_per_file.items()
    }


def test_filtering_lines_does_not_change_header_flag(spark, tmp_path):
    (tmp_path / "file").write_text("head\nrow\n")
    lines_df = TextFiles.in_folder(spark, str(tmp_path)).marked_lines()
    assert collect_rows(lines_df.filter("line != 'head'")) == [("file", "row", False)]


def test_reads_unusual_file_names_and_detects_compression_from_content(spark, tmp_path):
    (tmp_path / "k=v").mkdir()
    plain = b"hit\nmiss\n"
    contents = dict.fromkeys(
        ["no extension", "a[1]+%41.txt", "_a.csv", ".a", "a.gz", "c:d", "a._COPYING_"],
        plain,
    )
    contents |= {
        "packed.gz": gzip.compress(plain),
        "packed.csv": bz2.compress(plain),
        "_packed": gzip.compress(plain),
    }
    for name, content in (
        contents | dict.fromkeys(["k=v/inner.csv", "_SUCCESS", ".gone.crc"], plain)
    ).items():
        (tmp_path / name).write_bytes(content)
    files = TextFiles.in_folder(spark, str(tmp_path))
    assert (
        to_multiset(files.lines().filter("line != 'miss'"))
        == to_multiset(files.headers)
        == to_multiset((name, "hit") for name in contents)
    )


@pytest.mark.parametrize("first_no", [0, 2])
def test_large_files_load_fully_regardless_of_first_line_number(
    spark, tmp_path, small_dir, first_no
):
    content = ["Name,Age,Salary,Company", *["Ada,1,2.5,Works"] * 50_000]
    rows = [
        ("staff.csv", *numbered_line) for numbered_line in enumerate(content, first_no)
    ]
    data_dir = write_tables(tmp_path, small_dir, employee_lines=rows)
    assert staff.employee_csv_load(spark, data_dir).count() == 50_000
    assert collect_rows(streams.stream_employee_ingest(spark, data_dir)) == [
        ("staff.csv", 50_000, 0, 2.5)
    ]


def test_restore_files_splits_long_files_and_repeats_header(spark, tmp_path):
    lines_df = from_records(
        spark,
        [("big.csv", line_no, f"row {line_no}") for line_no in range(9, 1, -1)],
        "file_name string, line_no long, line string",
    )
    headers_df = from_records(
        spark, [("big.csv", "head"), ("bare", "only")], "file_name string, line string"
    )
    lines.restore_files(lines_df, str(tmp_path), headers_df, volume_lines=6)
    file_names = {
        storage.base_name(path) for path in storage.list_files(spark, str(tmp_path))
    }
    assert {
        name: (tmp_path / name).read_text().splitlines() for name in file_names
    } == {
        "big.csv": ["head", "row 2", "row 3", "row 4", "row 5"],
        "1~big.csv": ["head", "row 6", "row 7", "row 8", "row 9"],
        "bare": ["only"],
    }


def test_restore_files_writes_any_file_name_inside_target_folder(spark, tmp_path):
    names = [*FILE_NAMES, "", "..", "x._COPYING_"]
    lines_df = from_records(
        spark,
        [(name, 1, "x") for name in names],
        "file_name string, line_no long, line string",
    )
    lines.restore_files(lines_df, f"{tmp_path}/files")
    restored_paths = storage.list_files(spark, f"{tmp_path}/files")
    assert sorted(
        lines.original_name(storage.base_name(path)) for path in restored_paths
    ) == sorted(names)
    assert [path.name for path in tmp_path.iterdir()] == ["files"]


def test_parses_libsvm_lines_into_sparse_vectors(spark):
    texts = ["1 1:0.5 3:2", "0 2:1", "# comment", "", "1 9:1 4:1"]
    parsed = parse_libsvm(
        from_records(spark, [(text,) for text in texts], "line string")
    )
    assert collect_rows(parsed.accepted) == [
        (1.0, SparseVector(3, [0, 2], [0.5, 2])),
        (0.0, SparseVector(3, [1], [1])),
    ]
    assert collect_rows(parsed.rejected) == [("1 9:1 4:1",)]


def test_sink_writes_each_row_exactly_once_after_retry(spark, tmp_path):
    class FailOnceSink(FolderSink):
        def __call__(self, row):
            super().__call__(row)
            if row["id"] == 15 and not (tmp_path / "failed").exists():
                (tmp_path / "failed").touch()
                raise OSError("lost connection")

    df = spark.range(30, numPartitions=3)
    sink = FailOnceSink(spark, f"{tmp_path}/sink", df.schema, rows_per_write=2)
    with pytest.raises(Exception, match="lost connection"):
        for_each_row(df, sink)
    assert not sink.recorded(spark).filter("id BETWEEN 10 AND 19").count()
    for_each_row(df, sink)
    for_each_row(df, sink)
    assert to_multiset(sink.recorded(spark)) == to_multiset(df)


def test_sink_resolves_paths_through_viewfs_mount_table(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    df = spark.range(30, numPartitions=3)
    hadoop_conf.set("fs.viewfs.mounttable.mounted.link./scratch", tmp_path.as_uri())
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.defaultFS", "viewfs://mounted/")
    try:
        sink = FolderSink(spark, "/scratch/a sink", df.schema)
        assert to_multiset(
            sink.recorded(spark, expected_rows=for_each_row(df, sink))
        ) == to_multiset(df)
        with pytest.raises(OSError, match="30 of 31 rows"):
            sink.recorded(spark, expected_rows=31)
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)


def test_sink_rejects_file_system_unsupported_in_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.delitem(storage.ARROW_SCHEMES, "file")
    with pytest.raises(ValueError, match="Tasks cannot open"):
        FolderSink(spark, str(tmp_path), spark.range(0).schema)


def test_for_each_row_accepts_plain_function_as_sink(spark, tmp_path):
    for_each_row(spark.range(5), lambda row: Path(tmp_path, str(row["id"])).touch())
    assert sorted(path.name for path in tmp_path.iterdir()) == list("01234")


def test_batch_log_ignores_uncommitted_and_duplicate_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id long")
    spark.range(100).write.parquet(f"{tmp_path}/batch=01/attempt=interrupted")
    assert log.read().isEmpty()
    assert log.append("01", spark.range(2)) and not log.append("01", spark.range(50))
    assert to_multiset(log.read()) == to_multiset([(0, "01"), (1, "01")])


def test_upserts_are_idempotent_across_snapshots(spark, tmp_path):
    table = UpsertTable(
        BatchLog(spark, str(tmp_path), "id long, version int"), ["id"], snapshot_every=2
    )
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.upsert(
            batch_id,
            spark.range(batch_id, batch_id + 2).withColumn("version", F.lit(-batch_id)),
        )
    assert to_multiset(table.read()) == to_multiset(
        [(0, 0), (1, -1), (2, -2), (3, -3), (4, -3)]
    )
    scanned_batches = {path.split("/")[-3] for path in table.read().inputFiles()}
    assert scanned_batches == {"batch=000000000002-snapshot", "batch=000000000003"}
