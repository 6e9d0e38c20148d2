"""Tasks write to multiple partitions concurrently, without buffering rows for a sort."""

from __future__ import annotations

from contextlib import ExitStack

import pyarrow.parquet as pq

from orderwatch.storage.formats import PARQUET
from tests.builders import assert_same_rows, list_data_files

MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def make_interleaved_dates_df(spark, num_days):
    return spark.range(0, 400, 1, 1).selectExpr(
        "id", f"DATE '2023-08-18' + int(id % {num_days}) AS export_date"
    )


def test_partitioned_write_does_not_sort(spark, store):
    def save_and_capture_plan(writer, path):
        writer.save(path)
        spark.sql(
            "CREATE TABLE explained (id bigint, export_date date) USING parquet PARTITIONED BY (export_date)"
        )
        try:
            plans.append(
                spark.sql(
                    "EXPLAIN INSERT INTO explained SELECT * FROM {rows}", rows=df
                ).first()[0]
            )
        finally:
            spark.sql("DROP TABLE explained")

    table = store.by_export("numbers")
    df = make_interleaved_dates_df(spark, 3)
    plans = []
    assert_same_rows(table.read_parts([table.stage(df, save_and_capture_plan)]), df)
    assert "WriteFiles" in plans[0] and "Sort" not in plans[0]


def test_no_rows_are_lost_when_partitions_exceed_max_writers(spark, store):
    table = store.by_export("numbers")
    df = make_interleaved_dates_df(spark, 40)
    table.overwrite(df)
    assert len(table.days) == 40
    assert_same_rows(table.read(), df)


def test_only_low_cardinality_columns_are_dictionary_encoded(spark, store):
    columns = [
        "DATE '2023-08-18' AS export_date",
        "md5(string(id % 9)) AS few",
        "md5(string(id % 4000)) AS many",
    ]
    table = store.by_export("texts")
    df = spark.range(0, 12_000, 1, 1).selectExpr(*columns)
    table.overwrite(df)
    (file,) = list_data_files(store)
    assert [
        pq.read_metadata(file).row_group(0).column(i).has_dictionary_page
        for i in (0, 1)
    ] == [True, False]
    assert_same_rows(table.read(), df)


def test_max_writers_config_resets_after_last_write_and_preserves_user_override(
    spark, settings
):
    first_write = ExitStack()
    second_write = ExitStack()
    for stack in (first_write, second_write):
        stack.enter_context(
            PARQUET.writer_by(make_interleaved_dates_df(spark, 3), ["export_date"])
        )
    first_write.close()
    assert spark.conf.get(MAX_WRITERS_CONFIG_KEY) != "0"
    second_write.close()
    assert spark.conf.get(MAX_WRITERS_CONFIG_KEY) == "0"

    settings({MAX_WRITERS_CONFIG_KEY: "5"})
    with PARQUET.writer_by(make_interleaved_dates_df(spark, 3), ["export_date"]):
        assert spark.conf.get(MAX_WRITERS_CONFIG_KEY) == "5"
    assert spark.conf.get(MAX_WRITERS_CONFIG_KEY) == "5"
