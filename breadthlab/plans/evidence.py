"""What speaks for or against the trend classes: later returns, traded value, stated closes.

All three plans work on the panel, which is partitioned by symbol, so looking ahead or back
in a symbol's history needs no further shuffle. ``panel`` is stored before it is passed in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breadthlab.functions import MEASURE_TYPE
from breadthlab.operators.ingest import PANEL_CTE
from breadthlab.operators.trend import (
    DEFAULT_HORIZONS,
    MEASURES,
    SUFFIX,
    add_window_stats,
    classified_sql,
    classify,
    eligible_expr,
    trend_expr,
)
from breadthlab.plans.breadth import Horizons, indexed_panel
from breadthlab.sources.store import materialize

HORIZON_SETS = (((20, 10), (50, 25), (100, 50)), ((42, 30), (84, 60), (168, 120)), DEFAULT_HORIZONS)
DATES_AHEAD = 63


def compare_horizons(panel: DataFrame, sets: Sequence[Horizons] = HORIZON_SETS, ahead: int = DATES_AHEAD) -> DataFrame:
    """Median return after ``ahead`` trading dates, per measure, horizon set, month and trend.

    A set goes by its longest window. Only rows that are eligible under all sets count, so all
    sets are judged on the same rows. The windows of all sets are computed in one pass.
    """
    indexed = indexed_panel(panel)
    every = sorted({horizon for horizons in sets for horizon in horizons})
    later = Window.partitionBy("symbol").orderBy("day_idx").rangeBetween(ahead, ahead)
    close, then = (c.cast("double") for c in (F.col("close_price"), F.max("close_price").over(later)))
    rows = indexed.withColumn("gain", F.when((close > 0) & (then > 0), then / close - 1))
    classes = []
    for measure, value in MEASURES.items():
        tag = SUFFIX[measure]
        rows = add_window_stats(rows, value, tag, every)
        rows = rows.withColumn(f"eligible_{tag}", eligible_expr(value, tag, every))
        for horizons in sets:
            longest = max(w for w, _ in horizons)
            trend = F.when(F.col(f"eligible_{tag}"), trend_expr(value, tag, horizons))
            classes.append(F.struct(F.lit(measure).alias("measure"), F.lit(longest).alias("longest_window"), trend.alias("trend")))
    dates = panel.select("date").distinct().count()
    rows = rows.where(F.col("day_idx") + ahead <= dates)
    rows = rows.select(F.last_day("date").alias("month_end"), "gain", F.inline(F.array(*classes))).where("trend is not null")
    group = ["measure", "longest_window", "month_end", "trend"]
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.asc_nulls_last("gain")))
    known = F.count("gain").over(Window.partitionBy(*group))
    middle = F.when((place * 2 >= known) & (place * 2 <= known + 2) & ((known % 2 == 0) | (place * 2 == known + 1)), F.col("gain"))
    return rows.withColumn("middle", middle).groupBy(*group).agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("gain").isNull()).alias("n_missing"), F.avg("middle").alias("median_return")
    )


def price_delivery_agreement(panel: DataFrame, horizons: Horizons = DEFAULT_HORIZONS) -> DataFrame:
    """Per date, symbols and traded value by price trend and delivery trend together.

    ``panel`` keeps each row's ``turnover``. A measure for which a row isn't eligible has the
    trend ``none``; rows without any trend are left out.
    """
    classified = classify(indexed_panel(panel), {"price": horizons, "delivery": horizons}, keep=["turnover"])
    trends = [F.coalesce(f"trend_{tag}", F.lit("none")).alias(name) for tag, name in (("p", "price_trend"), ("d", "deliv_trend"))]
    rows = classified.where(F.coalesce("trend_p", "trend_d").isNotNull())
    turnover = F.coalesce(F.sum("turnover").cast("double"), F.lit(0.0))
    return rows.groupBy("date", *trends).agg(F.count("*").alias("n_symbols"), turnover.alias("turnover"))


def previous_close_breaks(panel: DataFrame) -> DataFrame:
    """Rows whose stated previous close differs from the panel's close of the trading date before.

    ``panel`` keeps each row's ``stated_close``. Each row also tells how many symbols could be
    compared on its date and how many differ.
    """
    by_symbol = Window.partitionBy("symbol").orderBy("day_idx")
    before = F.lag(F.struct("day_idx", "date", "close_price")).over(by_symbol)
    rows = indexed_panel(panel).withColumn("before", before).where(F.col("before.day_idx") == F.col("day_idx") - 1)
    rows = rows.select(
        "date", "symbol", F.col("before.date").alias("prev_date"), F.col("before.close_price").alias("panel_close"),
        F.col("stated_close").cast(MEASURE_TYPE).alias("stated_close"),
    )
    differs = F.col("panel_close") != F.col("stated_close")
    compared = materialize(rows.where(differs.isNotNull()))
    counts = compared.groupBy("date").agg(F.count("*").alias("n_compared"), F.count_if(differs).alias("n_breaks"))
    return compared.where(differs).join(F.broadcast(counts), "date")


def _number_sql(header: str) -> str:
    """DuckDB: the cell under ``header`` of a bound line ``b`` as a number, null for other text."""
    text = rf"regexp_replace(b.cells[list_position(b.names, '{header}')], '^\s+|\s+$', '', 'g')"
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST({text} AS DECIMAL(18,4)) END"


_PANEL_CELLS = f"""panel_cells AS (
    SELECT e.date, e.symbol, any_value({_number_sql("PREV_CLOSE")}) AS stated_close, any_value({_number_sql("TURNOVER_LACS")}) AS turnover
    FROM equity_lines e JOIN bound_lines b USING (file_id, line_no) GROUP BY ALL
)"""

PREVIOUS_CLOSE_BREAKS_SQL = f"""WITH {PANEL_CTE}, {_PANEL_CELLS},
dates AS (SELECT date, lag(date) OVER (ORDER BY date) AS prev_date FROM (SELECT DISTINCT date FROM panel)),
compared AS (
    SELECT c.date, c.symbol, d.prev_date, p.close_price AS panel_close, c.stated_close
    FROM panel_cells c JOIN dates d USING (date) JOIN panel p ON p.date = d.prev_date AND p.symbol = c.symbol
    WHERE p.close_price IS NOT NULL AND c.stated_close IS NOT NULL
)
SELECT * FROM (
    SELECT *, count(*) OVER (PARTITION BY date) AS n_compared,
           count(*) FILTER (WHERE panel_close <> stated_close) OVER (PARTITION BY date) AS n_breaks
    FROM compared
) WHERE panel_close <> stated_close"""

PRICE_DELIVERY_AGREEMENT_SQL = f"""WITH {PANEL_CTE}, {_PANEL_CELLS}
SELECT date, coalesce(trend_p, 'none') AS price_trend, coalesce(trend_d, 'none') AS deliv_trend,
       count(*) AS n_symbols, coalesce(sum(turnover), 0)::DOUBLE AS turnover
FROM ({classified_sql(PANEL_CTE)}) JOIN panel_cells USING (date, symbol)
WHERE trend_p IS NOT NULL OR trend_d IS NOT NULL GROUP BY ALL"""


def _compare_horizons_sql(sets: Sequence[Horizons], ahead: int) -> str:
    """DuckDB: each set classified on its own, joined on the rows that all of them cover."""
    parts = []
    for horizons in sets:
        for tag, measure in (("p", "price"), ("d", "delivery")):
            parts.append(f"SELECT date, symbol, '{measure}' AS measure, {max(w for w, _ in horizons)} AS longest_window, "
                         f"trend_{tag} AS trend FROM ({classified_sql(PANEL_CTE, horizons)}) WHERE eligible_{tag}")
    return f"""WITH {PANEL_CTE},
dates AS (SELECT date, lead(date, {ahead}) OVER (ORDER BY date) AS later FROM (SELECT DISTINCT date FROM panel)),
gains AS (
    SELECT p.date, p.symbol, CASE WHEN p.close_price > 0 AND q.close_price > 0
           THEN q.close_price::DOUBLE / p.close_price::DOUBLE - 1 END AS gain
    FROM panel p JOIN dates d USING (date) LEFT JOIN panel q ON q.date = d.later AND q.symbol = p.symbol
    WHERE d.later IS NOT NULL
),
classes AS ({" UNION ALL ".join(parts)}),
common AS (SELECT *, count(*) OVER (PARTITION BY measure, date, symbol) AS n FROM classes)
SELECT measure, longest_window, last_day(date) AS month_end, trend, count(*) AS n_rows,
       count(*) - count(gain) AS n_missing, median(gain) AS median_return
FROM common JOIN gains USING (date, symbol) WHERE n = {len(sets)} GROUP BY ALL"""


COMPARE_HORIZONS_SQL = _compare_horizons_sql(HORIZON_SETS, DATES_AHEAD)
