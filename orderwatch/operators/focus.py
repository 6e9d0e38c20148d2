"""Status flags and focus tags for matched confirmations."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.functions.cells import named, join_matching_names
from orderwatch.functions.dates import delivery_day
from orderwatch.operators.digests import table_fingerprint
from orderwatch.operators.partitioning import skew_join
from orderwatch.rules import DEFAULT_RULES, Rules

AVAILABLE_TAG = "overdue+available"


def delay_days(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the days from the requested delivery day to the confirmed date; negative when early."""
    return F.datediff(
        "confirmed_date", delivery_day("requested_date", rules.delivery_weekday)
    )


def is_overdue(rules: Rules = DEFAULT_RULES) -> Column:
    return delay_days(rules) > 0


def next_delivery_day(rules: Rules = DEFAULT_RULES) -> Column:
    return delivery_day(rules.today_column(), rules.delivery_weekday)


def is_next_delivery(rules: Rules = DEFAULT_RULES) -> Column:
    return F.col("confirmed_date") == next_delivery_day(rules)


def is_due(rules: Rules = DEFAULT_RULES) -> Column:
    """True if the requested date is on or before the next delivery day."""
    return F.col("requested_date") <= next_delivery_day(rules)


def is_waiting_for_goods(rules: Rules = DEFAULT_RULES) -> Column:
    """True if the line is due and overdue but not on the next delivery, so stock could be allocated immediately."""
    return is_overdue(rules) & ~is_next_delivery(rules) & is_due(rules)


def create_watchlist(spark: SparkSession, customer_names: Iterable[str]) -> DataFrame:
    """Create a watchlist DataFrame from the given customer names."""
    return spark.range(1).select(
        F.explode(F.lit(list(customer_names)).cast("array<string>")).alias(
            "sold_to_party_text"
        )
    )


def watchlist_fingerprint(watchlist: DataFrame) -> str:
    return table_fingerprint(watchlist.select("sold_to_party_text"))


def mark_watched(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Add a ``watched`` flag that is true if the customer name exactly matches a watchlist entry."""
    watched_customers = (
        watchlist.select("sold_to_party_text")
        .distinct()
        .withColumn("watched", F.lit(True))
    )
    joined = skew_join(df, watched_customers, ["sold_to_party_text"], "left")
    return joined.withColumn("watched", F.col("watched").isNotNull())


def with_flags(pairs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``changed``, ``improved``, ``overdue`` and ``next_delivery``.

    A confirmation with no predecessor counts as improved but not changed. ``improved`` compares dates only.
    """
    return pairs.withColumns(
        {
            "changed": F.coalesce(
                F.col("token") != F.col("previous_token"), F.lit(False)
            ),
            "improved": F.coalesce(
                F.col("confirmed_date") < F.col("previous_date"), F.lit(True)
            ),
            **_timing_flags(rules),
        }
    )


def tag_conditions(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the condition for each focus tag, in display order. Requires the flag columns and ``watched``."""
    watched_overdue = F.col("watched") & F.col("overdue")
    in_stock = F.coalesce(F.col("total_stock") > 0, F.lit(False))
    return {
        "watchlist_overdue": watched_overdue & ~F.col("next_delivery"),
        "watchlist_changed": watched_overdue & F.col("changed") & ~F.col("improved"),
        AVAILABLE_TAG: is_waiting_for_goods(rules) & in_stock,
    }


def with_focus_tags(pairs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the flag columns and ``focus``, which lists the matching tags or is an empty string."""
    return with_flags(pairs, rules).withColumn("focus", _focus_tags(rules))


def recompute_tags(
    report: DataFrame, watchlist: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Re-tag a change report for another watchlist, date or delivery weekday, none of which affects matching."""
    flagged = mark_watched(report, watchlist).withColumns(_timing_flags(rules))
    return flagged.withColumn("focus", _focus_tags(rules)).select(
        *map(named, report.columns)
    )


def _timing_flags(rules: Rules) -> dict[str, Column]:
    return {"overdue": is_overdue(rules), "next_delivery": is_next_delivery(rules)}


def _focus_tags(rules: Rules) -> Column:
    return join_matching_names(tag_conditions(rules), ", ")
