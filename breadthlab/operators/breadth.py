"""Daily and monthly breadth: how many symbols are bullish, bearish or sideways.

Daily breadth is one hash aggregate by date over the classified panel (partial
aggregation on the map side, so the shuffle carries a few counters per date and
partition). Price decides which dates exist: a date with no price-eligible symbol is
dropped even if delivery is eligible, and a date with no delivery-eligible symbol gets
zeros for all delivery columns, which then lower the monthly means.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from breadthlab.functions import rint2
from breadthlab.operators.trend import BEARISH, BULLISH, SIDEWAYS

CLASS_COLUMNS = {"p": ("bullish_p", "bearish_p", "sideways_p", "total_p",
                       "bull_pct_p", "bear_pct_p", "side_pct_p"),
                 "d": ("bullish_d", "bearish_d", "sideways_d", "total_d",
                       "bull_pct_d", "bear_pct_d", "side_pct_d")}
DAILY_COLUMNS = ("date", *CLASS_COLUMNS["p"], *CLASS_COLUMNS["d"])
MEASURE_COLUMNS = (*CLASS_COLUMNS["p"], *CLASS_COLUMNS["d"])
PCT_COLUMNS = tuple(c for c in MEASURE_COLUMNS if "_pct_" in c)
DAILY_SCHEMA = "date date, " + ", ".join(f"{c} {'double' if c in PCT_COLUMNS else 'bigint'}" for c in MEASURE_COLUMNS)


def _percent(n: Column, total: Column) -> Column:
    """100 times ``n`` over ``total`` as a double; 0 when the total is 0."""
    return F.coalesce(F.try_divide(n * 100, total).cast(DoubleType()), F.lit(0.0))


def _counts(tag: str) -> list[Column]:
    trend, eligible = F.col(f"trend_{tag}"), F.col(f"eligible_{tag}")
    bull, bear, side, total = CLASS_COLUMNS[tag][:4]
    return [
        F.count_if(trend == BULLISH).cast(LongType()).alias(bull),
        F.count_if(trend == BEARISH).cast(LongType()).alias(bear),
        F.count_if(trend == SIDEWAYS).cast(LongType()).alias(side),
        F.count_if(eligible).cast(LongType()).alias(total),
    ]


def _with_percent(df: DataFrame, tag: str) -> DataFrame:
    bull, bear, side, total, bp, brp, sp = CLASS_COLUMNS[tag]
    return df.withColumns({
        bp: _percent(F.col(bull), F.col(total)),
        brp: _percent(F.col(bear), F.col(total)),
        sp: _percent(F.col(side), F.col(total)),
    })


def daily_breadth(classified: DataFrame, tag: str) -> DataFrame:
    """Per date with at least one eligible symbol: counts and unrounded percentages."""
    agg = classified.groupBy("date").agg(*_counts(tag))
    total = CLASS_COLUMNS[tag][3]
    return _with_percent(agg.where(F.col(total) > 0), tag).select("date", *CLASS_COLUMNS[tag])


def class_counts(classified: DataFrame, extra_keys: list[str] = ()) -> DataFrame:
    """Price and delivery counts per date, also of dates without an eligible symbol."""
    return classified.groupBy(*extra_keys, "date").agg(*_counts("p"), *_counts("d"))


def combined_breadth(classified: DataFrame, extra_keys: list[str] = ()) -> DataFrame:
    """Price and delivery breadth on one row per price-eligible date, in one aggregate.

    ``extra_keys`` are grouping columns kept in front of ``date``.
    """
    agg = class_counts(classified, extra_keys).where(F.col("total_p") > 0)
    return _with_percent(_with_percent(agg, "p"), "d").select(*extra_keys, *DAILY_COLUMNS)


def segment_breadth(classified: DataFrame) -> DataFrame:
    """Combined breadth per file segment, and for all segments together as segment ``all``.

    ``classified`` keeps each row's ``segment``. The dates are those of
    :func:`combined_breadth`; a segment with rows but no eligible symbol has zeros.
    """
    counts = classified.groupBy("date", F.col("segment").cast("string").alias("segment")).agg(*_counts("p"), *_counts("d"))
    names = [*CLASS_COLUMNS["p"][:4], *CLASS_COLUMNS["d"][:4]]
    overall = counts.groupBy("date").agg(F.lit("all").alias("segment"), *[F.sum(c).alias(c) for c in names])
    overall = overall.where(F.col("total_p") > 0)
    rows = overall.unionByName(counts.join(overall.select("date"), "date", "left_semi"))
    return _with_percent(_with_percent(rows, "p"), "d").select("date", "segment", *MEASURE_COLUMNS)


def filter_report_range(daily: DataFrame, start: dt.date | str | None = None,
                        end: dt.date | str | None = None) -> DataFrame:
    """Rows with ``start <= date <= end``; a missing bound means no limit on that side."""
    if start is not None:
        daily = daily.where(F.col("date") >= F.to_date(F.lit(str(start))))
    if end is not None:
        daily = daily.where(F.col("date") <= F.to_date(F.lit(str(end))))
    return daily


def round_daily(daily: DataFrame) -> DataFrame:
    """Percentages rounded to 2 places, half to even; counts unchanged."""
    return daily.withColumns({c: rint2(c) for c in PCT_COLUMNS})


def _adder(name: str):
    """Merge function adding field ``name`` of each element to the accumulator."""
    return lambda acc, row: acc + row[name]


def monthly_breadth(daily: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Calendar-month means of the 14 daily columns, rounded to 2 places.

    Means are unweighted means of the unrounded daily values, summed in date order so
    that the result does not depend on partitioning. A month with no daily rows between
    the first and the last month gets a row of nulls. The daily rows are computed once.
    ``group_cols`` runs the same report independently per group (for example per as-of
    date). Months are labelled ``MMM-yy`` and ordered by ``month_end``.
    """
    keys = [*group_cols]
    by_month = daily.withColumn("month_end", F.last_day("date"))
    values = F.struct(F.col("date"), *[F.col(c).cast(DoubleType()).alias(c) for c in MEASURE_COLUMNS])
    means = by_month.groupBy(*keys, "month_end").agg(F.array_sort(F.collect_list(values)).alias("_rows"))
    n = F.size("_rows").cast(DoubleType())
    mean = F.struct(*[rint2(F.aggregate("_rows", F.lit(0.0), _adder(c)) / n).alias(c) for c in MEASURE_COLUMNS])
    report = means.select(*keys, "month_end", mean.alias("_mean")).groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("month_end", "_mean"))).alias("_months"),
        F.trunc(F.min("month_end"), "month").alias("_first"),
        F.trunc(F.max("month_end"), "month").alias("_last"),
    )
    every = F.transform(F.sequence("_first", "_last", F.expr("interval 1 month")), F.last_day)
    return (
        report.select(*keys, "_months", F.explode(every).alias("month_end"))
        .withColumn("_mean", F.try_element_at("_months", "month_end"))
        .select(*keys, "month_end", F.date_format("month_end", "MMM-yy").alias("month"), "_mean.*")
    )


def daily_breadth_sql(classified_sql: str, tags: tuple[str, ...] = ("p", "d")) -> str:
    """DuckDB: daily rows from a classified-panel statement; price decides the dates."""
    cols = []
    for tag in tags:
        bull, bear, side, total, bp, brp, sp = CLASS_COLUMNS[tag]
        cols += [
            f"count(*) FILTER (WHERE trend_{tag} = 'bullish')::BIGINT AS {bull}",
            f"count(*) FILTER (WHERE trend_{tag} = 'bearish')::BIGINT AS {bear}",
            f"count(*) FILTER (WHERE trend_{tag} = 'sideways')::BIGINT AS {side}",
            f"count(*) FILTER (WHERE eligible_{tag})::BIGINT AS {total}",
        ]
    pcts = []
    for tag in tags:
        bull, bear, side, total, bp, brp, sp = CLASS_COLUMNS[tag]
        for n, name in ((bull, bp), (bear, brp), (side, sp)):
            pcts.append(f"CASE WHEN {total} = 0 THEN 0.0 ELSE 100 * {n} / {total} END AS {name}")
    first_total = CLASS_COLUMNS[tags[0]][3]
    names = ", ".join(c for t in tags for c in CLASS_COLUMNS[t])
    return f"""SELECT date, {names} FROM (
    SELECT *, {", ".join(pcts)} FROM (
        SELECT date, {", ".join(cols)} FROM ({classified_sql}) GROUP BY date
    ) WHERE {first_total} > 0
)"""


def monthly_breadth_sql(daily_sql: str) -> str:
    """DuckDB: calendar-month means summed in date order, empty months as nulls, rounded."""
    means = ", ".join(
        f"round_even(list_reduce(list({c}::DOUBLE ORDER BY date), lambda a, b: a + b) / count(*) * 100, 0) / 100 AS {c}"
        for c in MEASURE_COLUMNS
    )
    return f"""WITH daily AS ({daily_sql}),
means AS (SELECT last_day(date) AS month_end, {means} FROM daily GROUP BY 1),
months AS (
    SELECT last_day(m::DATE) AS month_end
    FROM (SELECT unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)),
                                        INTERVAL 1 MONTH)) AS m FROM daily)
)
SELECT months.month_end, strftime(months.month_end, '%b-%y') AS month, {", ".join(MEASURE_COLUMNS)}
FROM months LEFT JOIN means USING (month_end)"""


# Column labels of one measure's section in the printed monthly report, in order.
SECTION_LABELS = ("Avg Bull", "Avg Bear", "Avg Side", "Avg Total", "Bull %", "Bear %", "Side %")


def report_section(monthly: DataFrame, tag: str) -> DataFrame:
    """One measure's seven monthly columns under their report labels (``p`` or ``d``)."""
    return monthly.select(
        "month_end",
        "month",
        *[F.col(c).alias(label) for c, label in zip(CLASS_COLUMNS[tag], SECTION_LABELS)],
    )
