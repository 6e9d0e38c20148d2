"""Write change reports as spreadsheets. Each sheet includes only the promise and extra columns that its rows use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.functions.dates import (
    LABEL_PREFIX,
    parse_validated_date,
    parse_label_date,
    snapshot_label,
)
from orderwatch.functions.tokens import trail_tokens
from orderwatch.operators.partitioning import broadcast_if_small, skew_join
from orderwatch.operators.running import with_running_aggregates
from orderwatch.operators.wide_history import (
    DERIVED_COLUMNS,
    DESCRIPTIVE_COLUMNS,
    REPORT_ORDER,
)
from orderwatch.schemas import CHANGE_REPORT, EXTRAS
from orderwatch.sources.history_workbooks import strip_page_suffix
from orderwatch.sources.workbooks import read_all_sheets
from orderwatch.storage.scratch import materialize
from orderwatch.storage.spreadsheets import (
    WorkbookShelf,
    new_sheet_columns,
    safe_file_name,
    render_text_cells,
    typed_cells,
    render_unpacked_cells,
)

ROWS_PER_FILE = 100_000

# Prefix for extra column names that an import would otherwise mistake for promise columns.
_EXTRA_PREFIX = "Extra "


def write_product_line_workbooks(
    changes: DataFrame, store: WorkbookShelf, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write the changes for each snapshot and product line to numbered workbooks, split by item range."""
    group_keys = ["snapshot_date", "pl"]
    item_counts = changes.groupBy(*group_keys, "item_index").count()
    item_counts = with_running_aggregates(
        item_counts, group_keys, ["item_index"], sums={"so_far": F.col("count")}
    )
    file_number = F.format_string(
        "%04d", F.floor((F.col("so_far") - F.col("count")) / rows_per_file) + 1
    )
    # Assign rows to files by item range, so each row is shuffled only to the task that writes it.
    ranges = item_counts.groupBy(*group_keys, file_number.alias("number")).agg(
        F.min("item_index").alias("_first"), F.max("item_index").alias("_last")
    )
    file_stem = F.concat_ws(
        "_",
        F.col("snapshot_date").cast("string"),
        safe_file_name(F.col("pl")),
        "number",
    )
    ranges = ranges.withColumn(
        "_file", F.concat(F.lit("changes_"), file_stem, F.lit(".xlsx"))
    ).drop("number")
    assigned = skew_join(changes, broadcast_if_small(ranges), group_keys).filter(
        "item_index BETWEEN _first AND _last"
    )
    store.replace_sheets(
        _build_sheet_rows(assigned.drop("_first", "_last")), REPORT_ORDER
    )


def build_history_sheet_rows(
    changes: DataFrame, existing_rows: DataFrame | None
) -> DataFrame:
    """Build the history workbook rows for each ``_file`` in ``changes``, adding one sheet per snapshot, oldest first.

    The file's ``existing_rows`` are preserved unchanged, except that a new sheet replaces the active sheet for the
    same snapshot date. Any other sheet whose name collides with a new sheet or its continuation is suffixed with its
    tab number.
    """
    new_rows = _build_sheet_rows(changes)
    if existing_rows is None:
        return new_rows
    new_dates = broadcast_if_small(
        changes.groupBy("_file").agg(F.collect_set("snapshot_date").alias("new_days"))
    )
    is_replaced = (F.col("status") == "counts") & F.array_contains(
        "new_days", F.col("snapshot_date")
    )
    has_name_conflict = F.array_contains(
        "new_days", parse_label_date(strip_page_suffix(F.lower("sheet_name")))
    )
    suffixed_name = F.when(
        has_name_conflict,
        F.format_string("%s #%d", "sheet_name", F.col("sheet_no") + 1),
    )
    retained_rows = skew_join(existing_rows, new_dates, ["_file"]).filter(~is_replaced)
    retained_rows = retained_rows.select(
        F.col("_file").alias("file_name"),
        "sheet_no",
        F.coalesce(suffixed_name, "sheet_name").alias("sheet_name"),
        "row_no",
        render_unpacked_cells().alias("cells"),
    )
    return new_rows.unionByName(retained_rows, allowMissingColumns=True)


def read_new_sheets(
    spark: SparkSession, folder: str, snapshots: DataFrame
) -> DataFrame:
    """Read typed rows back from the written history workbooks for the branches and dates in ``snapshots``.

    ``extras`` lists a row's extra columns as ``name=value`` pairs separated by ';'.
    """
    branch_id = (
        F.regexp_extract("file_name", "-?[0-9]+", 0).cast("bigint").alias("branch_id")
    )
    sheet_rows = materialize(
        read_all_sheets(spark, folder).select(
            branch_id, "sheet_name", "row_no", "cells"
        )
    )
    sheet_keys = ["branch_id", "sheet_name"]
    labeled_snapshots = snapshots.withColumn(
        "label", snapshot_label(F.col("snapshot_date"))
    )
    non_promise_count = F.size(
        F.filter("cells", lambda name: ~name.startswith(LABEL_PREFIX))
    )
    headers = sheet_rows.filter("row_no = 0").withColumn(
        "label", strip_page_suffix(F.col("sheet_name"))
    )
    headers = headers.join(labeled_snapshots, ["branch_id", "label"])
    headers = headers.select(
        *sheet_keys,
        "snapshot_date",
        F.col("cells").alias("names"),
        non_promise_count.alias("promises_at"),
    )
    derived_offset = F.col("promises_at") - len(DERIVED_COLUMNS)

    def serialize_cells(start: Column, end: Column, prefix: str) -> Column:
        def format_entry(name: Column, index: Column) -> Column:
            pair = F.concat(
                F.regexp_replace(name, f"^{prefix}", ""),
                F.lit("="),
                F.get("cells", index),
            )
            return F.when(index.between(start, end - 1), pair)

        return F.array_join(F.transform("names", format_entry), ";")

    return skew_join(sheet_rows.filter("row_no > 0"), headers, sheet_keys).select(
        "branch_id",
        "snapshot_date",
        "sheet_name",
        *_parse_cells(DESCRIPTIVE_COLUMNS, F.lit(0)),
        serialize_cells(
            F.lit(len(DESCRIPTIVE_COLUMNS)), derived_offset, _EXTRA_PREFIX
        ).alias("extras"),
        *_parse_cells(DERIVED_COLUMNS, derived_offset),
        serialize_cells(F.col("promises_at"), F.size("names"), LABEL_PREFIX).alias(
            "trail"
        ),
    )


def _build_sheet_rows(changes: DataFrame) -> DataFrame:
    """Build one sheet per ``_file`` and snapshot for ``replace_sheets``. Headers have a null item, so sort first."""
    known_columns = (*CHANGE_REPORT.names, "bad_cells", EXTRAS.name, "_file")
    descriptive_columns = [
        *DESCRIPTIVE_COLUMNS,
        *(name for name in changes.columns if name not in known_columns),
    ]
    extras = (
        F.col(EXTRAS.name)
        if EXTRAS.name in changes.columns
        else F.array().cast(EXTRAS.dataType)
    )
    rows = changes.withColumns(
        {"_extras": F.map_from_entries(extras), "_tokens": trail_tokens(F.col("trail"))}
    )

    sheet_keys = ["_file", "snapshot_date"]
    is_date_key = F.col("kind") == 1
    used_keys = rows.select(
        *sheet_keys,
        F.posexplode(F.array(F.map_keys("_extras"), F.map_keys("_tokens"))).alias(
            "kind", "all"
        ),
    )
    headers = broadcast_if_small(
        used_keys.withColumn("name", F.explode("all"))
        .groupBy(sheet_keys)
        .agg(
            F.sort_array(F.collect_set(F.when(~is_date_key, F.col("name")))).alias(
                "_names"
            ),
            F.sort_array(
                F.collect_set(F.when(is_date_key, F.col("name"))), asc=False
            ).alias("_days"),
        )
    )
    header_labels = F.concat(
        F.lit(descriptive_columns),
        F.transform(
            "_names",
            lambda name: F.concat_ws(
                "", F.when(parse_label_date(name).isNotNull(), _EXTRA_PREFIX), name
            ),
        ),
        F.lit(list(DERIVED_COLUMNS)),
        F.transform("_days", lambda day: F.concat(F.lit(LABEL_PREFIX), day)),
    )
    cells = F.concat(
        typed_cells(rows, descriptive_columns),
        render_text_cells(
            F.transform("_names", lambda name: F.try_element_at("_extras", name))
        ),
        typed_cells(rows, DERIVED_COLUMNS),
        render_text_cells(
            F.transform("_days", lambda day: F.try_element_at("_tokens", day))
        ),
    )
    sheet_columns = new_sheet_columns(snapshot_label(F.col("snapshot_date")))
    body = skew_join(rows, headers, sheet_keys).select(
        *sheet_columns, cells.alias("cells"), *REPORT_ORDER
    )
    return body.unionByName(
        headers.select(*sheet_columns, render_text_cells(header_labels).alias("cells")),
        allowMissingColumns=True,
    )


def _parse_cells(columns: Sequence[str], offset: Column) -> list[Column]:
    def parse_cell(name: str, text: Column) -> Column:
        data_type = CHANGE_REPORT[name].dataType
        return (
            parse_validated_date(text)
            if data_type.typeName() == "date"
            else text.cast(data_type)
        )

    return [
        parse_cell(name, F.get("cells", offset + index)).alias(name)
        for index, name in enumerate(columns)
    ]
