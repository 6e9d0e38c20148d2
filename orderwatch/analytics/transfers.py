"""Cover one branch's reported shortfall from stock that other branches hold and don't need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.analytics.supply import match_supply_to_demand, shippable_units
from orderwatch.operators.book import order_book
from orderwatch.operators.cleaning import (
    get_invalid_rows,
    filter_and_key_orders,
    category_mismatch_checks,
)
from orderwatch.operators.confirmations import open_quantity
from orderwatch.operators.items import is_reported, roll_up_items
from orderwatch.rules import DEFAULT_RULES, Rules
from orderwatch.session import run_concurrently
from orderwatch.sources.sheets import EXPORT_SHEETS, SheetLayout
from orderwatch.sources.workbook_scan import unpack_files
from orderwatch.sources.workbooks import WorkbookExports
from orderwatch.storage.scratch import ScratchDir, materialize
from orderwatch.storage.store import Store

_SCOPE_COLUMNS = ["branch_id"]
_MATERIAL_KEY = ["export_date", "material"]


def plan_transfers(
    files: DataFrame,
    store: Store,
    rules: Rules = DEFAULT_RULES,
    layouts: tuple[SheetLayout, SheetLayout] = EXPORT_SHEETS,
) -> DataFrame:
    """Replace the table of ``stock_transfers`` between the branches that sent these workbooks, and return it."""
    table = store.by_export("stock_transfers")
    with ScratchDir(store.spark) as scratch:
        cells = scratch.keep(
            unpack_files(files, [layout.sheet_name for layout in layouts]).drop("kinds")
        )
        exports = WorkbookExports.of(cells, scratch, layouts)

        def transfers() -> DataFrame:
            stock = scratch.keep(exports.stock)
            book = order_book(
                filter_and_key_orders(exports.orders, rules), stock, _SCOPE_COLUMNS
            )
            return compute_stock_transfers(
                roll_up_items(book, _SCOPE_COLUMNS), stock, rules
            )

        others = get_invalid_rows(
            exports.orders, not_an_order=category_mismatch_checks(rules)
        )
        run_concurrently(
            store.spark,
            lambda: table.overwrite(transfers()),
            lambda: store.table("quarantine/transfer_files").overwrite(
                exports.rejected_files
            ),
            lambda: store.table("quarantine/transfer_rows").overwrite(
                exports.rejected_rows
            ),
            lambda: store.table("quarantine/transfer_lines").overwrite(others),
        )
    return table.read()


def compute_stock_transfers(
    items: DataFrame, stock: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per export date and material, the ``units`` that go to each taking branch from each giving one.

    A branch offers the stock that exceeds its open demand. It wants what its demand exceeds its stock by, but no
    more than its reported items lack. The taker with the earliest requested date is served first, from the greatest
    offer first; ties go by ``branch_id``. What a taker still lacks is a row without a giver.
    """
    needs = {
        "demand": F.greatest(open_quantity(), F.lit(0)),
        "shortfall": F.when(is_reported(rules), F.col("not_confirmed")),
        "day": F.when(is_reported(rules), F.col("requested_date")),
    }
    branch = [*_MATERIAL_KEY, *_SCOPE_COLUMNS]
    sides = items.withColumns(needs).select(*branch, *needs)
    sides = sides.unionByName(
        stock.select(*branch, "total_stock"), allowMissingColumns=True
    )
    balances = sides.groupBy(branch).agg(
        (F.max(shippable_units()) - F.coalesce(F.sum("demand"), F.lit(0))).alias(
            "spare"
        ),
        F.coalesce(F.sum("shortfall"), F.lit(0)).alias("shortfall"),
        F.min("day").alias("day"),
    )

    spare = F.col("spare")
    gives = spare > 0
    # Offers of mistyped, enormous levels mustn't overflow when they are added up.
    units = (
        F.when(gives, spare)
        .otherwise(F.least(-spare, "shortfall"))
        .cast("decimal(19, 0)")
    )
    lots = {"gives": gives, "units": units, "day": F.when(~gives, F.col("day"))}
    lots = materialize(
        balances.withColumns(lots).select(*branch, *lots).filter("units > 0")
    )
    nobody = (
        lots.filter("NOT gives")
        .groupBy(_MATERIAL_KEY)
        .agg(F.sum("units").alias("units"), F.lit(True).alias("gives"))
    )
    order = [
        F.col("branch_id").isNull(),
        "day",
        F.when(F.col("gives"), -F.col("units")),
        "branch_id",
    ]
    transfers = match_supply_to_demand(
        lots.unionByName(nobody, allowMissingColumns=True), "branch_id", order
    )
    return transfers.select(
        *_MATERIAL_KEY,
        "taker_branch_id",
        "giver_branch_id",
        F.col("units").cast("bigint"),
    )
