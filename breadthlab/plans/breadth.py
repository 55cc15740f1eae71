"""End-to-end breadth plans over a panel: calendar, averages, classes, daily and monthly.

All but the reports is lazy. The panel is shuffled once by symbol; the calendar (one row
per trading date) is broadcast to it; one window operator computes every horizon of
both measures; one aggregate by date produces the daily rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breadthlab.operators.breadth import (
    DAILY_COLUMNS,
    combined_breadth,
    filter_report_range,
    monthly_breadth,
    round_daily,
    segment_breadth,
)
from breadthlab.operators.calendar import trading_calendar, with_day_index
from breadthlab.operators.trend import DEFAULT_HORIZONS, classify, trend_runs
from breadthlab.sources.store import materialize

Horizons = Sequence[tuple[int, int]]

# Report span and warm-up before it, in calendar days.
REPORT_DAYS = 365
WARMUP_DAYS = 380


def indexed_panel(panel: DataFrame) -> DataFrame:
    """The panel with its trading-day number from the panel's own calendar."""
    return with_day_index(panel, trading_calendar(panel))


def classified_panel(panel: DataFrame, price_horizons: Horizons = DEFAULT_HORIZONS,
                     delivery_horizons: Horizons = DEFAULT_HORIZONS) -> DataFrame:
    """Every panel row with eligibility and trend for price (``_p``) and delivery (``_d``)."""
    return classify(indexed_panel(panel), {"price": price_horizons, "delivery": delivery_horizons})


def symbol_trend_runs(panel: DataFrame, price_horizons: Horizons = DEFAULT_HORIZONS,
                      delivery_horizons: Horizons = DEFAULT_HORIZONS) -> DataFrame:
    """Per symbol and measure, the runs of consecutive trading dates in one trend class."""
    classified = classify(indexed_panel(panel), {"price": price_horizons, "delivery": delivery_horizons},
                          keep=["day_idx"])
    return trend_runs(classified)


def full_history_breadth(panel: DataFrame, price_horizons: Horizons = DEFAULT_HORIZONS,
                         delivery_horizons: Horizons = DEFAULT_HORIZONS) -> DataFrame:
    """Daily price and delivery breadth over all history, unrounded."""
    return combined_breadth(classified_panel(panel, price_horizons, delivery_horizons))


def breadth_by_segment(panel: DataFrame) -> DataFrame:
    """Full-history breadth per file segment and overall, from a panel that keeps ``segment``."""
    horizons = {"price": DEFAULT_HORIZONS, "delivery": DEFAULT_HORIZONS}
    return segment_breadth(classify(indexed_panel(panel), horizons, keep=["segment"]))


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def breadth_after(panel: DataFrame, cutoff: dt.date | str, horizons: Horizons = DEFAULT_HORIZONS) -> DataFrame:
    """Full-history breadth rows for dates after ``cutoff`` only, without recomputing the rest.

    Trading-day numbers come from the whole calendar; the window input is cut to the
    longest horizon of trading dates before the first new date, which is all that any
    new date's window can reach.
    """
    cal = trading_calendar(panel)
    cut = F.to_date(F.lit(str(cutoff)))
    first_new = cal.where(F.col("date") > cut).agg(F.min("day_idx")).first()[0]
    if first_new is None:
        return combined_breadth(classify(with_day_index(panel, cal).limit(0),
                                         {"price": horizons, "delivery": horizons}))
    reach = max(w for w, _ in horizons)
    indexed = with_day_index(panel, cal).where(F.col("day_idx") > first_new - reach)
    classified = classify(indexed, {"price": horizons, "delivery": horizons})
    return combined_breadth(classified).where(F.col("date") > cut)


def report_bounds(as_of: dt.date | str, report_days: int = REPORT_DAYS,
                  warmup_days: int | None = WARMUP_DAYS) -> tuple[dt.date | None, dt.date, dt.date]:
    """``(data_start, report_start, as_of)``; ``warmup_days=None`` keeps all history."""
    end = _as_date(as_of)
    report_start = end - dt.timedelta(days=report_days - 1)
    data_start = None if warmup_days is None else end - dt.timedelta(days=report_days + warmup_days)
    return data_start, report_start, end


def report_daily(panel: DataFrame, as_of: dt.date | str, report_days: int = REPORT_DAYS,
                 warmup_days: int | None = WARMUP_DAYS, horizons: Horizons = DEFAULT_HORIZONS,
                 rounded: bool = True, delivery_horizons: Horizons | None = None) -> DataFrame:
    """Daily breadth for the report year ending at ``as_of``.

    The input is cut to the warm-up start first (a per-symbol window cannot push a
    date filter down by itself), the averages run over that input, and the report
    range is applied after them. Delivery uses ``horizons`` unless it has its own.
    """
    data_start, report_start, end = report_bounds(as_of, report_days, warmup_days)
    cut = filter_report_range(panel, data_start, end)
    daily = filter_report_range(full_history_breadth(cut, horizons, delivery_horizons or horizons), report_start, end)
    return round_daily(daily) if rounded else daily


def breadth_reports(panel: DataFrame, as_of: dt.date | str, report_days: int = REPORT_DAYS,
                    warmup_days: int | None = WARMUP_DAYS, horizons: Horizons = DEFAULT_HORIZONS,
                    delivery_horizons: Horizons | None = None) -> tuple[DataFrame, DataFrame]:
    """``(monthly, daily)`` reports for the year ending at ``as_of``; daily is rounded.

    The daily rows (one per date) are computed once and stored; both reports read them.
    """
    daily = report_daily(panel, as_of, report_days, warmup_days, horizons, False, delivery_horizons)
    daily = materialize(daily)
    return monthly_breadth(daily), round_daily(daily)


def daily_report_preview(daily: DataFrame, limit: int = 5) -> DataFrame:
    """The earliest ``limit`` rows of a daily report, in date order."""
    return daily.orderBy("date").limit(limit)


def monthly_reports_by_as_of(panel: DataFrame, as_of_dates: Sequence[dt.date | str],
                             report_days: int = REPORT_DAYS, warmup_days: int = WARMUP_DAYS,
                             horizons: Horizons = DEFAULT_HORIZONS) -> DataFrame:
    """The monthly report as issued at each of several as-of dates, in one job.

    Each run sees only its own data window ``[data_start, as_of]``. A window of ``w``
    trading dates ending on a report date that lies wholly inside the run's data window
    sees exactly what it sees over all history, so that date's daily row is the
    full-history row. Only report dates within the longest horizon of the run's first
    trading date (their windows are cut short by the run's start) are recomputed from
    the run's own rows. The full history is classified once; the panel rows are copied
    per run only for runs that have such dates, and only up to the last of them.
    """
    spark = panel.sparkSession
    rows = []
    for a in as_of_dates:
        data_start, report_start, end = report_bounds(a, report_days, warmup_days)
        rows.append((end, data_start, report_start))
    runs = spark.createDataFrame(rows, "as_of date, data_start date, report_start date")
    reach = max(w for w, _ in horizons)
    # No run sees rows outside the union of their data windows.
    panel = filter_report_range(panel, min(r[1] for r in rows), max(r[0] for r in rows))
    cal = trading_calendar(panel)

    # Per run: its first trading date, the first date whose windows are complete, and
    # the first report date. One row per as-of date, so it is collected and reused.
    in_run = (cal["date"] >= runs["data_start"]) & (cal["date"] <= runs["as_of"])
    bound_rows = (
        runs.join(F.broadcast(cal), in_run)
        .groupBy("as_of", "data_start", "report_start")
        .agg(
            F.min("day_idx").alias("first_idx"),
            F.min(F.when(F.col("date") >= F.col("report_start"), F.col("day_idx"))).alias("report_idx"),
        )
        .withColumn(
            "whole_from",
            F.when(F.col("first_idx") > 1, F.col("first_idx") + reach - 1).otherwise(F.col("first_idx")),
        )
        .collect()
    )
    bound_schema = "as_of date, data_start date, report_start date, first_idx int, report_idx int, whole_from int"
    bounds = spark.createDataFrame(bound_rows, bound_schema)

    indexed = with_day_index(panel, cal)
    classified = classify(indexed, {"price": horizons, "delivery": horizons}, keep=["day_idx"])
    history = combined_breadth(classified, extra_keys=["day_idx"])
    whole = (
        history.join(
            F.broadcast(bounds),
            (F.col("date") >= F.col("report_start")) & (F.col("date") <= F.col("as_of"))
            & (F.col("day_idx") >= F.col("whole_from")),
        )
        .select("as_of", *DAILY_COLUMNS)
    )

    # Runs with report dates before ``whole_from``: their rows up to that point, per run.
    short_rows = [
        r for r in bound_rows if r.report_idx is not None and r.report_idx < r.whole_from
    ]
    if not short_rows:
        return monthly_breadth(whole, ("as_of",))
    short = spark.createDataFrame(short_rows, bound_schema).select(
        "as_of", "data_start", "report_start", "whole_from"
    )
    cut = indexed.join(
        F.broadcast(short),
        (indexed["date"] >= short["data_start"]) & (indexed["date"] <= short["as_of"])
        & (indexed["day_idx"] < short["whole_from"]),
    ).drop("data_start", "whole_from", "day_idx")
    classified = classify_by_group(cut, "as_of", horizons)
    partial = combined_breadth_by(classified, "as_of").where(F.col("date") >= F.col("report_start"))
    return monthly_breadth(whole.unionByName(partial.drop("report_start")), ("as_of",))


def classify_by_group(panel: DataFrame, group: str, horizons: Horizons) -> DataFrame:
    """Like :func:`classified_panel`, but with an independent calendar per ``group`` value."""
    from pyspark.sql import Window
    from pyspark.sql.types import IntegerType

    keep = [c for c in panel.columns if c not in ("date", "symbol", "close_price", "deliv_per")]
    cal = panel.select(group, "date").distinct().withColumn(
        "day_idx",
        F.row_number().over(Window.partitionBy(group).orderBy("date")).cast(IntegerType()),
    )
    indexed = panel.join(F.broadcast(cal), [group, "date"])
    return classify(indexed, {"price": horizons, "delivery": horizons}, partition=[group],
                    keep=keep)


def combined_breadth_by(classified: DataFrame, group: str) -> DataFrame:
    """:func:`combined_breadth` computed per ``group`` value."""
    return combined_breadth(classified, extra_keys=[group, "report_start"])
