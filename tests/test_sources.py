"""Tests for table storage, snapshot publishing, staging, input readers and CSV I/O."""

import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error, upper

from tests.support import collect_sorted_rows
from wardflow.sources import csv_files, tables
from wardflow.sources.editions import publish_tables, read_published
from wardflow.sources.inputs import read_verified_inputs, read_input
from wardflow.sources.schema import ROOMS, SchemaMismatchError
from wardflow.sources.scratch import Staging, create_scratch_folder
from wardflow.sources.tables import Table


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, "id bigint, name string")


def with_failing_column(df):
    return df.withColumn("name", raise_error(lit("stopped")).cast("string"))


def test_table_create_append_update_and_drop(output, rows):
    table = Table(output).create("id bigint, name string")
    assert collect_sorted_rows(table.read()) == []
    with pytest.raises(FileExistsError):
        table.create("id bigint")
    table.append(rows((1, "a"))).append(
        rows((2, "b")).select("name", "id"), notes={"step": 2}
    )
    table.update_column("name", upper("name"))
    assert collect_sorted_rows(Table(output).read()) == [(1, "A"), (2, "B")]
    assert Table(output).notes == {"step": 2}

    Table(output).drop()
    assert not table.exists()
    table.drop(if_exists=True)
    for action in (table.drop, table.read):
        with pytest.raises(FileNotFoundError):
            action()


@pytest.mark.parametrize("partition_by", [None, "id % 2"])
def test_upserts_replace_by_key_across_compactions(
    output, rows, monkeypatch, partition_by
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    table, expected = Table(output, partition_by), {}
    for step in range(5):
        changes = {0: f"v{step}", step + 1: "new"}
        expected |= changes
        assert collect_sorted_rows(
            table.upsert(rows(*changes.items()), "id").read()
        ) == sorted(expected.items())
    assert collect_sorted_rows(table.append(rows((0, "again"))).read()) == sorted(
        [(0, "again"), *expected.items()]
    )


@pytest.mark.parametrize(
    "change", [Table.append, lambda table, df: table.upsert(df, "id")]
)
def test_compaction_merges_small_writes_without_rewriting_large_files(
    spark, output, monkeypatch, change
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    table = Table(output).replace(spark.range(10, 50_000, numPartitions=1))
    large_files = table.read().inputFiles()
    for step in range(10):
        change(table, spark.range(step, step + 1, numPartitions=1))
    files = table.read().inputFiles()
    assert (
        set(large_files) < set(files)
        and len({Path(name).parent for name in files}) <= 4
    )
    assert collect_sorted_rows(table.read()) == [(i,) for i in range(50_000)]


def test_failed_write_or_audit_leaves_table_unchanged(output, rows):
    def failing_audit(written_df):
        raise ValueError(written_df.count())

    table = Table(output).replace(rows((1, "old")), notes={"step": 1})
    with pytest.raises(SparkRuntimeException):
        table.upsert(with_failing_column(rows((1, "new"))), "id", notes={"step": 2})
    with pytest.raises(ValueError):
        table.replace(rows((1, "new")), audit=failing_audit)
    assert (collect_sorted_rows(Table(output).read()), Table(output).notes) == (
        [(1, "old")],
        {"step": 1},
    )


def test_writer_deletes_only_its_own_superseded_folders(output, rows):
    (previous_run_folder,) = {
        Path(name).parent.name
        for name in Table(output).replace(rows((0, "a"))).read().inputFiles()
    }
    table = Table(output)
    for step in range(4):
        table.replace(rows((step, "b")))
    unused_folders = [Path(path).name for path in table.unused_folders()]
    assert previous_run_folder in unused_folders and len(unused_folders) == 2


def test_failed_publish_keeps_last_complete_snapshot(output, rows):
    publish_tables(output, {"a": rows((1, "old")), "b": rows((2, "old"))})
    with pytest.raises(SparkRuntimeException):
        publish_tables(
            output, {"a": rows((1, "new")), "b": with_failing_column(rows((2, "new")))}
        )
    assert [collect_sorted_rows(df) for df in read_published(output).values()] == [
        [(1, "old")],
        [(2, "old")],
    ]


def test_staging_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark, rows):
    with pytest.raises(KeyError), Staging(spark) as stage:
        files = [
            Path(name.removeprefix("file://"))
            for name in stage(rows((1, "a"))).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
        assert all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in files
        )
        raise KeyError
    assert not any(file.exists() for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "staging")


def test_schema_validation_reports_all_missing_and_mistyped_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"room_id": ["1"], "department": ["Renal"]}),
        tmp_path / "rooms.parquet",
    )
    with pytest.raises(
        SchemaMismatchError,
        match="room_id is string, expected bigint; floor_number is missing",
    ):
        read_verified_inputs(spark, str(tmp_path), ["rooms"])


def test_csv_loads_with_positional_or_inferred_schema(spark, tmp_path):
    file = tmp_path / "rooms.csv"
    file.write_bytes(b"Id,Flor,Numbr,Dept\r\n1,2,3,Renal\r\n")
    assert collect_sorted_rows(csv_files.load_csv(spark, str(file), ROOMS.ddl)) == [
        (1, 2, 3, "Renal")
    ]
    inferred_df = csv_files.load_with_inferred_schema(spark, str(file))
    assert inferred_df.dtypes == [
        ("Id", "int"),
        ("Flor", "int"),
        ("Numbr", "int"),
        ("Dept", "string"),
    ]


def test_csv_columns_are_mapped_by_header_per_file(spark, tmp_path):
    folder = tmp_path / "rooms.csv"
    folder.mkdir()
    (folder / "a b.csv").write_bytes(
        "\ufeffDepartment,RoomNumber,X,Floor Number,RoomID\r\nRenal,3,x,2,1\r\n".encode()
    )
    (folder / "c.csv").write_bytes(
        b'room_id,floor_number,room_number,department\n4,,6,"two\r\nlines"\n'
    )
    assert collect_sorted_rows(read_input(spark, str(tmp_path), "rooms")) == [
        (1, 2, 3, "Renal"),
        (4, None, 6, "two\r\nlines"),
    ]

    (folder / "d.csv").write_bytes(b"floor_number,room_id,numbr,department\n")
    with pytest.raises(SchemaMismatchError, match="d.csv has no column room_number"):
        read_input(spark, str(tmp_path), "rooms")


def test_header_detection_avoids_sort(spark, tmp_path, monkeypatch, capsys):
    for name, header in {"a.csv": "x,y", "b.csv": "y,x", "c.csv": "x,y"}.items():
        (tmp_path / name).write_text(f"{header}\n" + "1,2\nz,z\n" * 1000)
    df_class = type(spark.range(0))
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df, collect=df_class.collect: df.explain() or collect(df),
    )
    layouts = csv_files.find_layouts(spark, str(tmp_path))
    actual = [
        (layout.header, [Path(file).name for file in layout.files])
        for layout in layouts
    ]
    assert actual == [("x,y", ["a.csv", "c.csv"]), ("y,x", ["b.csv"])]
    plan = capsys.readouterr().out
    assert "FileScan text" in plan and "Sort [" not in plan


def test_load_csv_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "rooms.csv").write_text("a,b,c,d\n1,second,3,Renal\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        csv_files.load_csv(spark, str(tmp_path), ROOMS.ddl).collect()


def test_csv_export_round_trips_arbitrary_text(spark, output, rows):
    # Generate random strings from characters that CSV writers and readers treat specially.
    rng, alphabet = random.Random(0), [
        '"',
        ",",
        "\n",
        "\r",
        " ",
        "\t",
        "\\",
        "N",
        "é",
        "\ufeff",
        "\0",
        "#",
        "😀",
    ]
    texts = [
        None,
        "",
        "x" * 300_000,
        *["".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(5000)],
    ]
    source_df = rows(*enumerate(texts))
    csv_files.write_export(source_df, output.path)
    assert collect_sorted_rows(
        csv_files.read_export(spark, output.path, source_df.schema)
    ) == list(enumerate(texts))
    assert collect_sorted_rows(
        csv_files.load_by_header(spark, output.path, source_df.schema)
    ) == list(enumerate(texts))
