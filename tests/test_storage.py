from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderwatch.cli import main
from orderwatch.plans.touched import AffectedKeys
from orderwatch.storage import folders
from orderwatch.storage.formats import CSV, PARQUET
from orderwatch.storage.scratch import ScratchDir, get_checkpoint_dir
from tests.builders import FRIDAY, list_data_files, parse_month_day, values


def make_ids_df(spark, *ids, on=FRIDAY):
    return (
        spark.range(10)
        .filter(F.col("id").isin(*ids))
        .withColumn("export_date", F.lit(on))
    )


@pytest.mark.parametrize(
    "file_format", [PARQUET, CSV], ids=lambda file_format: file_format.name
)
def test_overwrite_with_empty_dataframe_clears_table(spark, store, file_format):
    store.table("report", file_format).overwrite(make_ids_df(spark, 1, 2))
    assert values(store.table("report").read(), "id", "export_date") == [
        (1, FRIDAY),
        (2, FRIDAY),
    ]
    store.table("report", file_format).overwrite(make_ids_df(spark))
    assert store.table("report").read().collect() == []


def test_failed_write_leaves_table_unchanged(spark, store):
    store.by_export("book").replace_partitions(make_ids_df(spark, 1), [FRIDAY])
    failing_df = make_ids_df(spark, 2, 9).filter(
        F.when(F.col("id") < 9, True).otherwise(F.raise_error("lost"))
    )
    with pytest.raises(PySparkException):
        store.by_export("book").replace_partitions(failing_df, [FRIDAY])
    assert values(store.by_export("book").read(), "id") == [1]


def test_replaced_parts_from_current_run_are_deleted_and_user_files_preserved(
    spark, store
):
    table = store.by_export("book")
    later_date = parse_month_day("08.25")
    table.replace_partitions(
        make_ids_df(spark, 1).union(make_ids_df(spark, 2, on=later_date)), []
    )
    user_file = Path(table.path, "_note.txt")
    user_file.write_text("mine")
    table.replace_partitions(make_ids_df(spark, 3), [FRIDAY])
    assert values(spark.read.parquet(table.path), "id") == [2, 3]
    table.replace_partitions(make_ids_df(spark), [later_date])
    assert len(list(Path(table.path).glob("write=*"))) == 1
    assert list(store.unused_folders()) == [] and user_file.read_text() == "mine"


def test_replaced_parts_from_earlier_run_are_listed_but_not_deleted(
    spark, store, monkeypatch, capsys
):
    table = store.by_export("quarantine/book")
    table.replace_partitions(
        make_ids_df(spark, 1).union(make_ids_df(spark, 5, on=parse_month_day("08.25"))),
        [],
    )
    monkeypatch.setattr(folders, "_OWN_PATHS", set())
    table.replace_partitions(make_ids_df(spark, 2), [FRIDAY])

    main(["unused", "--output", store.path])
    (unused_path,) = capsys.readouterr().out.splitlines()
    assert values(spark.read.parquet(unused_path), "id") == [1]


def test_keep_replaced_retains_previous_version_for_existing_readers(spark, store):
    table = replace(store, keep_replaced=True).by_export("book")
    table.replace_partitions(make_ids_df(spark, 1), [FRIDAY])
    previous_version_df = table.read()
    table.replace_partitions(make_ids_df(spark, 2), [FRIDAY])

    (unused_path,) = table.unused_folders()
    assert (
        values(spark.read.parquet(unused_path), "id")
        == values(previous_version_df, "id")
        == [1]
    )


def test_schema_evolution_fills_missing_columns_with_null(spark, store):
    store.by_export("book").replace_partitions(
        make_ids_df(spark, 1).withColumn("old", F.lit("a")), []
    )
    store.by_export("book").replace_partitions(
        make_ids_df(spark, 2, on=parse_month_day("08.25")).withColumn(
            "new", F.lit("b")
        ),
        [],
    )
    assert values(store.by_export("book").read(), "id", "old", "new") == [
        (1, "a", None),
        (2, None, "b"),
    ]


def test_concurrent_writer_is_rejected(spark, store):
    first_writer = store.table("report")
    second_writer = store.table("report")
    first_writer.overwrite(make_ids_df(spark, 1))
    with pytest.raises(FileExistsError):
        second_writer.overwrite(make_ids_df(spark, 2))
    assert values(store.table("report").read(), "id") == [1]


def test_reading_missing_table_raises_file_not_found(store):
    with pytest.raises(FileNotFoundError, match="no table"):
        store.table("nothing").read()


def test_upsert_rewrites_only_affected_buckets_as_bucket_count_changes(spark, store):
    expected, all_keys = {}, list(range(200))
    for step, (bucket_count, keys) in enumerate(
        [(1, all_keys), (4, [1]), (16, [2, 3]), (2, [2, 300]), (8, [3, 300, 301])]
    ):
        keys_df = spark.createDataFrame(
            [(FRIDAY, key) for key in keys], "export_date date, key long"
        )
        updates_df = keys_df.filter("key != 3").withColumn("step", F.lit(step))
        files_before = list_data_files(store)
        AffectedKeys(keys_df).replace(
            store.by_export("keyed"), updates_df, {FRIDAY: bucket_count}
        )
        expected |= {key: step for key in keys if key != 3}
        assert values(store.by_export("keyed").read(), "key", "step") == sorted(
            expected.items()
        )
        assert step < 2 or files_before & list_data_files(store)
    assert (
        store.by_export("keyed").read().columns == updates_df.columns
        and list(store.unused_folders()) == []
    )


def test_scratch_data_is_stored_in_checkpoint_dir_and_deleted_on_exit(spark):
    with ScratchDir(spark) as scratch:
        assert values(scratch.keep(make_ids_df(spark, 3), "export_date"), "id") == [3]
        assert scratch.path.startswith(get_checkpoint_dir(spark))
    assert scratch.names() == []
    assert Path(get_checkpoint_dir(spark).removeprefix("file:")).exists()


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
