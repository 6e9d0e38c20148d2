"""Ready-to-run analytics queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwatch.analytics import (
    deliveries,
    lifecycle,
    promises,
    quality,
    shortfall,
    sketches,
    supply,
)
from orderwatch.analytics.history_audit import audit_history_edits
from orderwatch.analytics.transfers import plan_transfers
from orderwatch.operators.cleaning import clean_lines, get_rejected_lines
from orderwatch.operators.clocks import Calendar
from orderwatch.plans.backlog import Backlog
from orderwatch.plans.branch_histories import ImportedHistories
from orderwatch.sources.parquet import DataFolder
from orderwatch.storage.store import Store


def order_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines excluded from the order book, with the rejection reason and invalid columns."""
    quarantine = Store.temporary(spark).by_export("quarantine/order_lines")
    quarantine.overwrite(
        get_rejected_lines(DataFolder(spark, data_dir).read("order_lines"))
    )
    return quarantine.read().select(
        "export_date",
        "sales_document",
        "sales_document_item",
        "material",
        "confirmed_date",
        "reason",
        "bad_columns",
    )


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, placeholder and distinct values per export and column."""
    return quality.profile_columns(DataFolder(spark, data_dir).read("order_lines"))


def stock_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ordered materials whose stock lookup fails or duplicates their order lines."""
    backlog = Backlog.read(spark, data_dir)
    return quality.find_stock_lookup_problems(backlog.lines, backlog.raw_stock)


def item_line_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose lines have conflicting values in a column that the report aggregates with max."""
    return quality.find_line_conflicts(
        clean_lines(DataFolder(spark, data_dir).read("order_lines"))
    )


def masked_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose confirmed quantity is inflated by duplicate lines or stock rows."""
    backlog = Backlog.read(spark, data_dir)
    return quality.find_inflated_confirmations(backlog.lines, backlog.repeats)


def watchlist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer names that fail to match the watchlist only because of spelling differences."""
    folder = DataFolder(spark, data_dir)
    return quality.find_watchlist_near_matches(
        folder.read("order_lines"), folder.read("watchlist")
    )


def promise_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each current promise with its item's previous promises and flag the pairs that matching retains."""
    backlog = Backlog.read(spark, data_dir)
    return promises.explain_matches(
        promises.deduplicate_promises(backlog.promises), backlog.calendar
    )


def focus_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched promises with their changed, improved and overdue flags and their focus tags."""
    backlog = Backlog.read(spark, data_dir)
    return _build_tagged_matches(
        promises.deduplicate_promises(backlog.promises), backlog, data_dir
    ).select(
        "export_date",
        "item_index",
        "so_mat_index",
        "pl",
        "sold_to_party_text",
        "requested_date",
        "confirmed_date",
        "confirmed_quantity",
        "total_stock",
        "token",
        "previous_token",
        "changed",
        "improved",
        "overdue",
        "next_delivery",
        "focus",
    )


def focus_tag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return focus tags that were raised or cleared since the previous export."""
    backlog = Backlog.read(spark, data_dir)
    tagged_matches = _build_tagged_matches(
        promises.deduplicate_promises(backlog.promises), backlog, data_dir
    )
    return promises.detect_tag_changes(tagged_matches, backlog.calendar)


def hidden_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active promises that matching excludes from the change report."""
    backlog = Backlog.read(spark, data_dir)
    return promises.find_unmatched_promises(backlog.promises, backlog.calendar)


def schedule_quantity_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quantity of each item that moved from one promised date to another."""
    backlog = Backlog.read(spark, data_dir)
    return promises.compute_quantity_shifts(backlog.weighted, backlog.calendar)


def export_item_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items that were added, reappeared, changed or were removed in each export."""
    backlog = Backlog.read(spark, data_dir)
    return lifecycle.build_item_change_feed(backlog.items, backlog.calendar)


def reentered_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that were removed and re-entered under a different item number."""
    backlog = Backlog.read(spark, data_dir)
    return lifecycle.find_reentered_items(backlog.items, backlog.calendar)


def promise_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often and how far each item's promised completion date moved."""
    return lifecycle.compute_date_slippage(Backlog.read(spark, data_dir).items)


def unconfirmed_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration and outcome of each item's streaks on the unconfirmed report."""
    backlog = Backlog.read(spark, data_dir)
    return lifecycle.compute_report_streaks(backlog.items, backlog.calendar)


def item_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item status transitions (short, confirmed, forgotten, delivering) between consecutive exports."""
    backlog = Backlog.read(spark, data_dir)
    return lifecycle.count_status_transitions(
        backlog.items_with_forgotten, backlog.calendar
    )


def promise_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per controller, the outcomes of items promised in full by the next export."""
    backlog = Backlog.read(spark, data_dir)
    return lifecycle.summarize_due_promise_outcomes(backlog.items, backlog.calendar)


def slip_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect exports in which a controller's promises slipped far more often than in earlier exports."""
    backlog = Backlog.read(spark, data_dir)
    return lifecycle.detect_slip_spikes(backlog.items, backlog.calendar)


def controller_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each controller's ten most urgent items on the unconfirmed report."""
    return shortfall.build_worklist(
        Backlog.read(spark, data_dir, with_levels=True).reported
    )


def shortfall_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtotal the unconfirmed report by product line and controller, with the change since the previous export."""
    backlog = Backlog.read(spark, data_dir)
    return shortfall.compute_subtotals(backlog.reported, backlog.calendar)


def shortfall_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank materials by their reported shortfall."""
    return shortfall.rank_materials_by_shortfall(Backlog.read(spark, data_dir).reported)


def horizon_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of the unconfirmed report under alternative horizons and minimum ages."""
    return shortfall.simulate_report_horizons(Backlog.read(spark, data_dir).items)


def shortage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reported orders that compete for the same materials in short supply."""
    return shortfall.cluster_competing_orders(Backlog.read(spark, data_dir).reported)


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shortfalls, overdue promises and uncollected goods per customer and export."""
    watchlist = DataFolder(spark, data_dir).read("watchlist")
    return deliveries.build_customer_scorecard(
        Backlog.read(spark, data_dir).weighted_with_clocks, watchlist
    )


def forgotten_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each customer's uncollected lines by age."""
    return deliveries.bucket_uncollected_by_age(
        Backlog.read(spark, data_dir).weighted_current
    )


def delivery_day_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume of each weekly delivery per product line."""
    return deliveries.compute_weekly_delivery_volume(
        Backlog.read(spark, data_dir).weighted_current
    )


def order_completion_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date each sales order can be delivered in full, and its blocking item."""
    return deliveries.compute_order_completion(Backlog.read(spark, data_dir).items)


def lead_time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify overdue items by cause: a requested date that is too early, or slow supply."""
    return deliveries.classify_delay_causes(Backlog.read(spark, data_dir).items)


def delivery_weekday_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the promises that would be overdue if the weekly delivery ran on another weekday."""
    return deliveries.simulate_delivery_weekdays(
        Backlog.read(spark, data_dir, with_levels=True).weighted_with_clocks
    )


def material_stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each material's open demand with its stock and compute the stockout date."""
    return supply.compute_stock_coverage(
        Backlog.read(spark, data_dir, with_levels=True).items
    )


def overdue_stock_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate on-hand stock to overdue items that are tagged as available."""
    backlog = Backlog.read(spark, data_dir)
    current_promises = promises.deduplicate_promises(backlog.promises, "material")
    return supply.allocate_stock(
        current_promises,
        _build_tagged_matches(current_promises, backlog, data_dir),
        backlog.levels,
    )


def forgotten_release_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose reallocations of uncollected goods to reported items that need the same material."""
    backlog = Backlog.read(spark, data_dir)
    return supply.reallocate_uncollected_goods(
        backlog.weighted_current, backlog.reported
    )


def stock_arrival_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restocked materials that still have items with a shortfall."""
    backlog = Backlog.read(spark, data_dir)
    return supply.find_restocked_materials(
        backlog.items, backlog.levels, backlog.calendar
    )


def branch_stock_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers of surplus stock to branches with a reported shortfall."""
    return plan_transfers(
        DataFolder(spark, data_dir).read("export_workbooks"), Store.temporary(spark)
    )


def history_edit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows in branch history workbooks whose promise or history was deleted or manually edited."""
    histories = ImportedHistories(Store.temporary(spark))
    histories.take_in(DataFolder(spark, data_dir).read("history_workbooks"))
    return audit_history_edits(histories.read())


def complete_order_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return due orders, flagging a maximal set that can all ship complete from stock."""
    backlog = Backlog.read(spark, data_dir)
    return supply.release_complete_orders(backlog.items, backlog.levels)


def approx_backlog_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct counts of items, customers and materials with unconfirmed lines."""
    table = Store.temporary(spark).by_export("reach_sketches")
    sketches.write_hll_sketches(Backlog.read(spark, data_dir).weighted, table)
    return sketches.estimate_cumulative_distinct_counts(
        table.read(), Calendar(table.filled_days)
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail delays of active promises per product line."""
    return sketches.compute_delay_quantiles(
        Backlog.read(spark, data_dir).weighted_current
    )


def approx_frequent_unconfirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the materials and customers that account for the most unconfirmed lines."""
    return sketches.find_unconfirmed_heavy_hitters(
        clean_lines(DataFolder(spark, data_dir).read("order_lines"))
    )


def approx_export_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of items shared by each pair of exports."""
    return sketches.estimate_export_overlap(
        clean_lines(DataFolder(spark, data_dir).read("order_lines"))
    )


def _build_tagged_matches(
    current_promises: DataFrame, backlog: Backlog, data_dir: str
) -> DataFrame:
    return promises.tag_matches(
        current_promises,
        backlog.calendar,
        DataFolder(backlog.spark, data_dir).read("watchlist"),
    )
