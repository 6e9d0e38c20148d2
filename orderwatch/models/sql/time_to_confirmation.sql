-- The Kaplan-Meier estimate of how long short items stay short.
-- uses: item_rollup
WITH starts AS (
    SELECT item_index, min(export_date) AS since, arg_min(pl, export_date) AS pl
    FROM item_rollup
    WHERE not_confirmed > 0
    GROUP BY item_index
), spells AS (
    SELECT
        s.pl,
        min(export_date) FILTER (not_confirmed <= 0) AS confirmed_on,
        (coalesce(confirmed_on, max(export_date)) - since)::INT AS days
    FROM starts s JOIN item_rollup USING (item_index)
    WHERE export_date >= since
    GROUP BY item_index, s.pl, since
), events AS (
    SELECT
        pl,
        days,
        (sum(count(*)) OVER (PARTITION BY pl ORDER BY days DESC))::BIGINT AS at_risk,
        count(confirmed_on) AS confirmed_items,
        count(*) - count(confirmed_on) AS censored_items
    FROM spells
    GROUP BY pl, days
)
SELECT *, product(1 - confirmed_items / at_risk) OVER (PARTITION BY pl ORDER BY days) AS still_short FROM events
