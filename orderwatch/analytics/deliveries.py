"""Weekly delivery metrics by customer, order and product line, derived from promised dates."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.functions.aggregates import sum_where
from orderwatch.functions.dates import delivery_day, parse_lead_time_days
from orderwatch.operators.book import row_weight, in_stock_weight, count_lines
from orderwatch.operators.confirmations import is_current, is_forgotten
from orderwatch.operators.focus import (
    delay_days,
    is_next_delivery,
    is_overdue,
    is_waiting_for_goods,
    mark_watched,
    next_delivery_day,
)
from orderwatch.operators.items import is_short
from orderwatch.rules import DEFAULT_RULES, Rules


def build_customer_scorecard(
    book: DataFrame, watchlist: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate shortfalls, overdue lines and uncollected lines per export and customer.

    ``book`` must include the clock (reference date) columns. Lines are attributed to their own customer, and
    items to the maximum ``sold_to_party`` of their lines. Two grouping sets compute both in a single pass.
    """
    book = mark_watched(book, watchlist).withColumn("customer", F.col("sold_to_party"))
    grouping_sets = [["export_date", "item_index"], ["export_date", "customer"]]
    line_conditions = {
        "current_lines": is_current(),
        "forgotten_lines": is_forgotten(),
        "overdue_lines": is_current() & is_overdue(rules),
    }
    subtotals = book.groupingSets(
        grouping_sets, "export_date", "item_index", "customer"
    ).agg(
        F.max("sold_to_party").alias("sold_to_party"),
        F.max("sold_to_party_text").alias("name"),
        F.bool_or("watched").alias("watched"),
        (
            F.max("order_quantity")
            - F.sum(F.col("confirmed_quantity") * row_weight(book))
        ).alias("not_confirmed"),
        *[
            count_lines(book, condition).alias(name)
            for name, condition in line_conditions.items()
        ],
    )
    is_item = F.col("item_index").isNotNull()
    customer_totals = subtotals.groupBy("export_date", "sold_to_party").agg(
        F.max(F.when(~is_item, F.col("name"))).alias("sold_to_party_text"),
        F.bool_or(~is_item & F.col("watched")).alias("watched"),
        F.count_if(is_item).alias("item_count"),
        F.count_if(is_item & is_short()).alias("short_items"),
        sum_where(is_item & is_short(), "not_confirmed").alias("short_quantity"),
        *[sum_where(~is_item, name).alias(name) for name in line_conditions],
    )
    return customer_totals.withColumn(
        "overdue_share", F.try_divide("overdue_lines", "current_lines")
    )


def bucket_uncollected_by_age(current_lines: DataFrame) -> DataFrame:
    """Bucket each customer's ``forgotten`` lines by days since the promised date, to prioritize reminders."""
    age_days = F.datediff("snapshot_date", "confirmed_date")
    age_band = (
        F.when(age_days <= 7, "1-7")
        .when(age_days <= 28, "8-28")
        .when(age_days <= 91, "29-91")
        .otherwise("92+")
    )
    return (
        current_lines.filter("forgotten")
        .groupBy("export_date", "sold_to_party", age_band.alias("age_band"))
        .agg(
            count_lines(current_lines).alias("line_count"),
            F.count_distinct("item_index").alias("item_count"),
            F.sum(F.col("confirmed_quantity") * row_weight(current_lines)).alias(
                "quantity"
            ),
            F.max(age_days).alias("oldest_days"),
        )
    )


def compute_weekly_delivery_volume(
    current_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate volume per upcoming delivery and product line. Past-due promises roll into the next delivery."""
    today = rules.today_column()
    delivery_date = delivery_day(
        F.greatest("confirmed_date", today), rules.delivery_weekday
    )
    weeks_ahead = (F.datediff("delivery_day", next_delivery_day(rules)) / 7).cast("int")
    return (
        current_lines.withColumn("delivery_day", delivery_date)
        .groupBy("export_date", "delivery_day", "pl", weeks_ahead.alias("weeks_ahead"))
        .agg(
            count_lines(current_lines).alias("line_count"),
            F.count_distinct("sold_to_party").alias("customer_count"),
            F.sum(F.col("confirmed_quantity") * row_weight(current_lines)).alias(
                "quantity"
            ),
            count_lines(current_lines, F.col("confirmed_date") < today).alias(
                "carried_over_lines"
            ),
            count_lines(current_lines, is_overdue(rules)).alias("overdue_lines"),
        )
    )


def compute_order_completion(
    items: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the date each sales order can ship in full and identify its blocking item.

    If any item is short or has no confirmed date, the completion date is null and the blocking item is
    the one among them with the largest shortfall.
    """
    is_unsettled = is_short() | F.col("confirmed_date").isNull()
    blocking_priority = F.when(is_unsettled, F.col("not_confirmed")).otherwise(
        F.unix_date("confirmed_date")
    )
    last_delivery_date = delivery_day(F.max("confirmed_date"), rules.delivery_weekday)
    requested_delivery_date = delivery_day(
        F.max("requested_date"), rules.delivery_weekday
    )
    completion_date = F.when(F.count_if(is_unsettled) == 0, last_delivery_date)
    return items.groupBy("export_date", "sales_document").agg(
        F.count("*").alias("item_count"),
        F.count_if(is_unsettled).alias("unsettled_items"),
        requested_delivery_date.alias("wanted_on"),
        completion_date.alias("complete_on"),
        F.datediff(completion_date, requested_delivery_date).alias("days_late"),
        F.min(F.struct(~is_unsettled, -blocking_priority, "item_index"))[
            "item_index"
        ].alias("blocking_item"),
    )


def classify_delay_causes(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Classify overdue items as 'short_notice', 'slow_supply' or 'unknown_lead_time', with their median delay.

    The median is exact and is computed from pre-aggregated counts per delay value instead of item rows.
    """
    lead_time = parse_lead_time_days(F.col("standard_lead_time"))
    standard_delivery_date = delivery_day(
        F.date_add("created_on", lead_time), rules.delivery_weekday
    )
    cause = (
        F.when(lead_time.isNull(), "unknown_lead_time")
        .when(F.col("confirmed_date") <= standard_delivery_date, "short_notice")
        .otherwise("slow_supply")
    )
    group_cols = ["export_date", "pl", "cause"]
    overdue_items = items.filter(is_overdue(rules)).withColumns(
        {"cause": cause, "delay": delay_days(rules)}
    )
    delay_counts = overdue_items.groupBy(*group_cols, "delay").agg(
        F.count("*").alias("items")
    )
    return delay_counts.groupBy(group_cols).agg(
        F.sum("items").alias("item_count"),
        F.percentile("delay", 0.5, F.col("items")).alias("median_delay_days"),
    )


def simulate_delivery_weekdays(
    book: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count overdue promises per export for each possible delivery weekday.

    ``book`` must include the clock (reference date) columns and stock levels.
    """

    def build_weekday_totals(weekday: int) -> Column:
        scenario_rules = replace(rules, delivery_weekday=weekday)
        return F.struct(
            F.lit(weekday).alias("weekday"),
            F.sum("lines").alias("current_lines"),
            sum_where(is_overdue(scenario_rules), "lines").alias("overdue_lines"),
            sum_where(is_next_delivery(scenario_rules), "lines").alias(
                "next_delivery_lines"
            ),
            sum_where(is_waiting_for_goods(scenario_rules), "lines_in_stock").alias(
                "available_lines"
            ),
        )

    date_counts = book.groupBy("export_date", "requested_date", "confirmed_date").agg(
        count_lines(book, is_current()).alias("lines"),
        sum_where(is_current(), in_stock_weight(book)).alias("lines_in_stock"),
    )
    totals = date_counts.groupBy("export_date").agg(
        F.array(*map(build_weekday_totals, range(1, 8))).alias("weekdays")
    )
    return totals.select("export_date", F.inline("weekdays"))
