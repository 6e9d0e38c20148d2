"""Settings changes that do not affect matching produce the same history as a fresh backfill, without rematching."""

from __future__ import annotations

from dataclasses import replace

from orderwatch import Rules
from orderwatch.operators.focus import create_watchlist
from orderwatch.plans import tracking
from orderwatch.plans.late_lines import track_micro_batch
from orderwatch.storage.store import Store
from tests.builders import (
    FRIDAY,
    assert_same_rows,
    make_backlog,
    parse_month_day,
    line,
    make_empty_watchlist,
    make_stock_row,
    stopped_at,
    values,
)

EXPORT_DATES = [parse_month_day("08.11"), FRIDAY]


def test_new_settings_retag_stored_pairs_without_rematching(spark, store, monkeypatch):
    def run_backfill(store, watched=(), **rules):
        backlog = make_backlog(spark, lines, [make_stock_row()], rules=Rules(**rules))
        tracking.backfill(backlog, create_watchlist(spark, watched), store.history())
        return store.history()

    def spy_run_rows(current_df, *args):
        recorded_sessions.append(current_df.sparkSession)
        return original_run_rows(current_df, *args)

    common_fields = {"requested_date": "2023.08.25", "route.no": "north"}
    lines = [
        line(
            f"{order_number}_10",
            export_date,
            confirmed_date=f"2023.08.{25 + (order_number + offset) % 7}",
            **common_fields,
        )
        for offset, export_date in enumerate(EXPORT_DATES)
        for order_number in range(8)
    ]
    store, new_settings = replace(store, rows_per_bucket=4), {
        "watched": ["X"],
        "delivery_weekday": 1,
        "days_after_export": 7,
    }
    initial_tags = values(run_backfill(store).read(), "overdue", "focus")
    fresh_history = run_backfill(Store.temporary(spark), **new_settings)
    recorded_sessions = []
    original_run_rows = tracking.run_rows
    monkeypatch.setattr(tracking, "run_rows", spy_run_rows)
    with stopped_at(store.location("history"), after_commits=1):
        run_backfill(store, **new_settings)
    retagged_history = run_backfill(store, **new_settings)

    assert (
        spark not in recorded_sessions
        and values(retagged_history.read(), "overdue", "focus") != initial_tags
    )
    assert_same_rows(retagged_history.read(), fresh_history.read())
    first, second = retagged_history.snapshots
    assert [first.counts, second.counts] == [
        snapshot.counts for snapshot in fresh_history.snapshots
    ]
    assert (
        second.follows(first)
        and second.bucket_count == 2
        and retagged_history.read_by_item(second).count() == 8
    )


def test_backfill_does_not_reuse_pairs_modified_by_late_lines(spark, store):
    on_time_lines = [line("1_10", EXPORT_DATES[0]), line("2_10", FRIDAY)]
    for batch_id, lines in enumerate([on_time_lines, [line("2_10", EXPORT_DATES[0])]]):
        track_micro_batch(
            make_backlog(spark, lines), batch_id, make_empty_watchlist(spark), store
        )
    tracking.backfill(
        make_backlog(spark, on_time_lines),
        create_watchlist(spark, ["X"]),
        store.history(),
    )
    assert values(store.history().read(), "item_index", "previous_token") == [
        ("1_10", None),
        ("2_10", None),
    ]
