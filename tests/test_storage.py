"""Test table storage, exports and the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mergelens.session import new_scratch_dir, get_shared_dir
from mergelens.sources.exports import describe_export, read_export, write_export
from mergelens.sources.folders import Folder
from mergelens.sources.inputs import read_snapshot_files, create_registry
from mergelens.sources.tables import Table
from tests.comparison import assert_same_rows, rows_of


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "key string, value int").coalesce(
        1
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), "pairs", key=["key"])


def with_failing_column(df):
    return df.withColumn("value", F.raise_error(F.lit("made-up failure")).cast("int"))


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_overwrites_all_rows_without_affecting_existing_readers(table, pairs):
    table.replace(pairs(("a", 1), ("b", 2)))
    table.upsert(pairs(("c", 3)))
    snapshot_df = table.read()
    table.replace(pairs(("d", 4), ("d", 4)))
    assert rows_of(table.read()) == [("d", 4), ("d", 4)]
    assert snapshot_df.count() == 3
    assert [Path(path).name for path in table.superseded()] == [
        "000001-full",
        "000002-patch",
    ]


def test_upsert_replaces_inserts_and_deletes_by_key(spark, tmp_path, table, pairs):
    table.replace(pairs(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    table.upsert(
        pairs(("a", 6), ("d", 7), ("d", 8), (None, 9)),
        replacing=pairs(("a", 0), ("b", 0)),
    )
    table.upsert(pairs(("b", 10)), replacing=pairs(("a", 0)))
    reader_without_key = Table(spark, str(tmp_path), "pairs")
    assert_same_rows(
        rows_of(reader_without_key.read()),
        [("b", 10), ("c", 4), ("d", 7), ("d", 8), (None, 9)],
    )


def test_accumulated_patches_are_compacted(table, pairs):
    for value in range(10):
        table.upsert(pairs((str(value % 3), value)))
    assert sorted(rows_of(table.read())) == [("0", 9), ("1", 7), ("2", 8)]
    assert len(table.superseded()) == 9


@pytest.mark.parametrize("write", [Table.replace, Table.upsert])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(table, pairs, write):
    table.replace(pairs(("a", 1)))
    with pytest.raises(Exception, match="made-up failure"):
        write(table, with_failing_column(pairs(("a", 2))))
    assert rows_of(table.read()) == [("a", 1)]
    write(table, pairs(("a", 2)))
    assert rows_of(table.read()) == [("a", 2)]


def test_write_commits_when_success_markers_are_disabled(table, pairs, configure):
    configure({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    table.replace(pairs(("a", 1)))
    assert rows_of(table.read()) == [("a", 1)]


def test_export_writes_snappy_parquet_to_fixed_path_and_survives_failed_overwrite(
    spark, tmp_path, pairs
):
    export_dir = tmp_path / "not" / "there" / "yet"
    write_export({"pairs": pairs(("old", 1))}, str(export_dir))
    write_export({"pairs": pairs(("new", None), ("new", None))}, str(export_dir))
    with pytest.raises(Exception, match="made-up failure"):
        write_export(
            {
                "pairs": pairs(("newer", 3)),
                "other": with_failing_column(pairs(("newer", 3))),
            },
            str(export_dir),
        )

    assert rows_of(read_export(spark, str(export_dir), "pairs")) == [
        ("new", None),
        ("new", None),
    ]
    [part_file] = (export_dir / "pairs.parquet").glob("part-*.parquet")
    assert (
        pq.ParquetFile(part_file).metadata.row_group(0).column(0).compression
        == "SNAPPY"
    )
    [(name, row_count, size_kb)] = rows_of(
        describe_export(spark, str(export_dir), "pairs")
    )
    assert (name, row_count) == ("pairs", 2)
    assert size_kb == pytest.approx(part_file.stat().st_size / 1024, abs=0.0051)


@pytest.mark.parametrize("renames_before_the_stop", range(8))
def test_interrupted_export_is_atomic_across_tables(
    spark, tmp_path, renames_before_the_stop
):
    names = "abc"
    original_rename = Folder.rename
    allowed_renames = iter(range(renames_before_the_stop))

    def export(run_id):
        write_export(
            dict.fromkeys(names, spark.range(run_id, run_id + 1, numPartitions=1)),
            str(tmp_path),
        )

    def rename_or_interrupt(*args):
        if next(allowed_renames, None) is None:
            raise InterruptedError
        original_rename(*args)

    export(1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", rename_or_interrupt)
        export(2)
    run_ids = {read_export(spark, str(tmp_path), name).first().id for name in names}
    assert run_ids == {2 if renames_before_the_stop else 1}
    export(3)
    assert [
        pq.read_table(tmp_path / f"{name}.parquet")["id"].to_pylist() for name in names
    ] == [[3]] * 3


def count_scanned_rows(df):
    """Count the rows output by the Parquet scans of an executed DataFrame, after data skipping."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


@pytest.mark.parametrize("key", ["id", "lpad(id, 7, '0')"])
def test_lookup_of_recent_keys_and_one_old_key_skips_most_rows(
    spark, tmp_path, configure, key
):
    configure({"spark.sql.adaptive.enabled": "false"})
    table = Table(spark, str(tmp_path), "large", key=["key"], order=["key"])
    table.replace(
        spark.range(1_000_000)
        .selectExpr("id * 7919 % 1000000 AS id")
        .selectExpr(f"{key} AS key")
    )
    matched_df = table.read(
        only=spark.range(999_000, 1_000_100)
        .union(spark.range(5, 6))
        .selectExpr(f"{key} AS key")
    )
    assert len(matched_df.collect()) == 1001
    assert 1001 <= count_scanned_rows(matched_df) < 60_000


def test_snapshots_are_read_as_whole_files_and_keyed_by_filename(spark, tmp_path):
    for name in (
        "raw_alpha_prs.json",
        "c++.json",
        "a%2Fb.json",
        "100%.json",
        "notes.txt",
    ):
        (tmp_path / name).write_text('[\n  {"title": "größe"}\n]', encoding="utf-8")
    (tmp_path / "raw_blank_prs.json").write_text("")
    files = dict(rows_of(read_snapshot_files(spark, str(tmp_path)).drop("saved_at")))
    assert files.pop("blank") == ""
    assert files == dict.fromkeys(
        ["alpha", "c++", "a/b", "100%"], '[\n  {"title": "größe"}\n]'
    )


def test_create_registry_assigns_ids_and_rejects_duplicate_names(spark):
    assert rows_of(create_registry(spark, ["acme/alpha", "other/beta"])) == [
        (1, "alpha", "acme/alpha"),
        (2, "beta", "other/beta"),
    ]
    with pytest.raises(ValueError):
        create_registry(spark, ["acme/alpha", "other/alpha"])


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_dir(spark, "work")
    second = new_scratch_dir(spark, "work")
    assert first != second
    assert first.startswith(spark.sparkContext.getCheckpointDir())
    assert spark.conf.get("spark.checkpoint.dir", "") in first


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
