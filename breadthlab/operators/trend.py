"""Trailing moving averages over the trading calendar, eligibility and trend classes.

Averages use prefix sums per symbol: the sum over the last ``w`` trading dates is the
running sum up to today minus the running sum up to ``day_idx - w``. Both are
``UNBOUNDED PRECEDING`` range frames, which Spark evaluates incrementally, so all
horizons of both measures cost one shuffle, one sort and one pass.

Measures are fixed-point decimals; the windows work on their unscaled value (the
decimal times ``10^scale``) as a 64-bit integer, split into high and low bits that are
summed apart. So every sum is exact for any value of the decimal type, stays in
fixed-width codegen, and a value can be compared with its mean exactly: ``value * n``
against the window sum. A flat series therefore stays sideways, and a value equal to
any of its averages is sideways.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from breadthlab.functions import MEASURE_TYPE

# (window in trading dates, minimum non-null values) per horizon; the defaults for
# both closing price and delivery percentage.
DEFAULT_HORIZONS: tuple[tuple[int, int], ...] = ((63, 30), (126, 60), (252, 120))

MEASURES = {"price": "close_price", "delivery": "deliv_per"}
SUFFIX = {"price": "p", "delivery": "d"}

BULLISH, BEARISH, SIDEWAYS = "bullish", "bearish", "sideways"

# Unscaled units per measure unit (10^scale of the measure decimal type).
UNITS = 10 ** MEASURE_TYPE.scale


# A measure's integer is HIGH * 2^LOW_BITS + LOW; sums of either part stay far below 2^63.
LOW_BITS = 30


def unscaled(c: Column) -> Column:
    """The measure as an exact integer count of its smallest unit."""
    return (c * F.lit(UNITS)).cast(LongType())


def high_part(units: Column) -> Column:
    """The bits above the lowest ``LOW_BITS``, with the sign."""
    return F.shiftright(units, LOW_BITS)


def low_part(units: Column) -> Column:
    """The lowest ``LOW_BITS`` bits, never negative."""
    return units.bitwiseAND(F.lit((1 << LOW_BITS) - 1))


def _frames(partition: Sequence[str] = ()):
    by_symbol = Window.partitionBy(*partition, "symbol").orderBy("day_idx")
    return by_symbol.rangeBetween(Window.unboundedPreceding, 0), by_symbol


def window_sums(value: Column, window: int, partition: Sequence[str] = ()) -> tuple[Column, Column, Column]:
    """Exact sums (high and low part) and count of ``value`` over the last ``window`` trading dates.

    ``partition`` adds keys in front of ``symbol`` (for independent runs in one job).
    """
    upto, by_symbol = _frames(partition)
    before = by_symbol.rangeBetween(Window.unboundedPreceding, -window)

    def total(part: Column) -> Column:
        return F.coalesce(F.sum(part).over(upto), F.lit(0)) - F.coalesce(F.sum(part).over(before), F.lit(0))

    n = F.count(value).over(upto) - F.coalesce(F.count(value).over(before), F.lit(0))
    return total(high_part(unscaled(value))), total(low_part(unscaled(value))), n.cast(LongType())


def add_window_stats(df: DataFrame, value_col: str, tag: str,
                     horizons: Sequence[tuple[int, int]],
                     partition: Sequence[str] = ()) -> DataFrame:
    """Add ``{tag}_h{w}`` and ``{tag}_l{w}`` (exact sums) and ``{tag}_n{w}`` (count) for each horizon."""
    cols = {}
    for w, _ in horizons:
        cols[f"{tag}_h{w}"], cols[f"{tag}_l{w}"], cols[f"{tag}_n{w}"] = window_sums(F.col(value_col), w, partition)
    return df.withColumns(cols)


def eligible_expr(value_col: str, tag: str, horizons: Sequence[tuple[int, int]]) -> Column:
    """Value present and every horizon has at least its minimum of non-null values."""
    cond = F.col(value_col).isNotNull()
    for w, m in horizons:
        cond = cond & (F.col(f"{tag}_n{w}") >= m)
    return cond


def trend_expr(value_col: str, tag: str, horizons: Sequence[tuple[int, int]]) -> Column:
    """``bullish`` / ``bearish`` / ``sideways`` by strict exact comparison; null if ineligible."""
    v = unscaled(F.col(value_col))
    above = below = None
    for w, _ in horizons:
        n = F.col(f"{tag}_n{w}")
        low = low_part(v) * n - F.col(f"{tag}_l{w}")
        high = high_part(v) * n - F.col(f"{tag}_h{w}") + high_part(low)
        over, under = (high > 0) | ((high == 0) & (low_part(low) > 0)), high < 0
        above = over if above is None else above & over
        below = under if below is None else below & under
    return (
        F.when(~eligible_expr(value_col, tag, horizons), F.lit(None).cast("string"))
        .when(above, F.lit(BULLISH))
        .when(below, F.lit(BEARISH))
        .otherwise(F.lit(SIDEWAYS))
    )


def average_expr(tag: str, window: int, minimum: int) -> Column:
    """The mean as a double, null below the minimum of observations."""
    n = F.col(f"{tag}_n{window}")
    high, low = (F.col(f"{tag}_{part}{window}").cast(DoubleType()) for part in "hl")
    total = (high * F.lit(float(1 << LOW_BITS)) + low) / F.lit(float(UNITS))
    return F.when(n >= minimum, total / n)


def moving_averages(indexed: DataFrame, measure: str,
                    horizons: Sequence[tuple[int, int]] = DEFAULT_HORIZONS) -> DataFrame:
    """Per panel row: ``value``, ``ma_<w>`` and ``n_<w>`` for one measure.

    ``indexed`` is the panel with ``day_idx`` from the trading calendar.
    """
    value_col = MEASURES[measure]
    tag = SUFFIX[measure]
    stats = add_window_stats(indexed, value_col, tag, horizons)
    return stats.select(
        "date",
        "symbol",
        F.col(value_col).alias("value"),
        *[average_expr(tag, w, m).alias(f"ma_{w}") for w, m in horizons],
        *[F.col(f"{tag}_n{w}").alias(f"n_{w}") for w, _ in horizons],
    )


def classify(indexed: DataFrame, horizons_by_measure: dict[str, Sequence[tuple[int, int]]],
             partition: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Panel rows with ``eligible_<x>`` and ``trend_<x>`` for each measure (x = p or d).

    All measures share the same window partitioning and ordering, so Spark evaluates
    them in one window operator after one shuffle by symbol. ``partition`` adds
    window keys in front of ``symbol``; ``keep`` lists extra columns to carry.
    """
    df = indexed
    out = [*keep, "date", "symbol", "close_price", "deliv_per"]
    for measure, horizons in horizons_by_measure.items():
        value_col, tag = MEASURES[measure], SUFFIX[measure]
        df = add_window_stats(df, value_col, tag, horizons, partition)
        df = df.withColumn(f"eligible_{tag}", eligible_expr(value_col, tag, horizons))
        df = df.withColumn(f"trend_{tag}", trend_expr(value_col, tag, horizons))
        out += [f"eligible_{tag}", f"trend_{tag}"]
    return df.select(*out)


def trend_states(indexed: DataFrame, measure: str,
                 horizons: Sequence[tuple[int, int]] = DEFAULT_HORIZONS) -> DataFrame:
    """``date, symbol, eligible, trend`` for one measure."""
    tag = SUFFIX[measure]
    classified = classify(indexed, {measure: horizons})
    return classified.select(
        "date",
        "symbol",
        F.col(f"eligible_{tag}").alias("eligible"),
        F.col(f"trend_{tag}").alias("trend"),
    )


def trend_runs(classified: DataFrame) -> DataFrame:
    """Runs of consecutive trading dates on which a symbol keeps one trend class.

    ``classified`` carries ``day_idx`` and both measures' ``trend_p`` / ``trend_d``.
    A run ends where the class changes, where the symbol is not eligible, or where it
    has no row on a trading date. Gaps and islands: within ``(measure, symbol, trend)``
    in date order, ``day_idx`` minus the row's rank is constant along a run. The
    windows and the aggregate are keyed by symbol first, so they reuse the panel's
    partitioning by symbol; a symbol holds at most one row per trading date and
    measure, so no group outgrows the calendar.
    """
    pairs = F.array(
        F.struct(F.lit("price").alias("measure"), F.col("trend_p").alias("trend")),
        F.struct(F.lit("delivery").alias("measure"), F.col("trend_d").alias("trend")),
    )
    states = (
        classified.select("symbol", "date", "day_idx", F.inline(pairs))
        .where(F.col("trend").isNotNull())
    )
    rank = F.row_number().over(Window.partitionBy("symbol", "measure", "trend").orderBy("day_idx"))
    islands = states.withColumn("_island", F.col("day_idx") - rank)
    return (
        islands.groupBy("symbol", "measure", "trend", "_island")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).cast(LongType()).alias("days"),
        )
        .select("measure", "symbol", "trend", "start_date", "end_date", "days")
    )


def dense_grid_sql(panel_cte: str, horizons: Sequence[tuple[int, int]] = DEFAULT_HORIZONS,
                   source: str = "panel") -> str:
    """DuckDB statement of the windows over a dense date-by-symbol grid with ROWS frames.

    It is a second, independent formulation used by the tests: every symbol gets a row
    on every calendar date, so a ROWS frame of ``w`` rows spans ``w`` trading dates.
    Output: ``date, symbol, in_panel, close_price, deliv_per`` plus ``{p,d}_s{w}`` sums
    and ``{p,d}_n{w}`` counts. ``source`` names the CTE holding the panel rows.
    """
    stats = []
    for w, _ in horizons:
        frame = f"OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW)"
        stats += [
            f"coalesce(sum(close_price) {frame}, 0) AS p_s{w}",
            f"count(close_price) {frame} AS p_n{w}",
            f"coalesce(sum(deliv_per) {frame}, 0) AS d_s{w}",
            f"count(deliv_per) {frame} AS d_n{w}",
        ]
    return f"""WITH {panel_cte},
grid_calendar AS (SELECT DISTINCT date FROM {source}),
grid_symbols AS (SELECT DISTINCT symbol FROM {source}),
grid AS (
    SELECT c.date, s.symbol, p.symbol IS NOT NULL AS in_panel, p.close_price, p.deliv_per
    FROM grid_calendar c CROSS JOIN grid_symbols s
    LEFT JOIN {source} p ON p.date = c.date AND p.symbol = s.symbol
)
SELECT date, symbol, in_panel, close_price, deliv_per, {", ".join(stats)} FROM grid"""


def classified_sql(panel_cte: str, horizons: Sequence[tuple[int, int]] = DEFAULT_HORIZONS,
                   source: str = "panel") -> str:
    """DuckDB: panel rows with ``eligible_p, trend_p, eligible_d, trend_d`` (see dense_grid_sql)."""
    parts = []
    for tag, col in (("p", "close_price"), ("d", "deliv_per")):
        elig = " AND ".join([f"{col} IS NOT NULL"] + [f"{tag}_n{w} >= {m}" for w, m in horizons])
        above = " AND ".join(f"{col} * {tag}_n{w} > {tag}_s{w}" for w, _ in horizons)
        below = " AND ".join(f"{col} * {tag}_n{w} < {tag}_s{w}" for w, _ in horizons)
        parts.append(f"({elig}) AS eligible_{tag}")
        parts.append(
            f"CASE WHEN NOT ({elig}) THEN NULL WHEN {above} THEN 'bullish' "
            f"WHEN {below} THEN 'bearish' ELSE 'sideways' END AS trend_{tag}"
        )
    return f"""SELECT date, symbol, close_price, deliv_per, {", ".join(parts)}
FROM ({dense_grid_sql(panel_cte, horizons, source)}) WHERE in_panel"""


def moving_averages_sql(panel_cte: str, measure: str,
                        horizons: Sequence[tuple[int, int]] = DEFAULT_HORIZONS) -> str:
    """DuckDB: the moving-average rows of one measure."""
    tag, col = SUFFIX[measure], MEASURES[measure]
    mas = ", ".join(
        f"CASE WHEN {tag}_n{w} >= {m} THEN {tag}_s{w}::DOUBLE / {tag}_n{w} END AS ma_{w}"
        for w, m in horizons
    )
    ns = ", ".join(f"{tag}_n{w}::BIGINT AS n_{w}" for w, _ in horizons)
    return f"""SELECT date, symbol, {col} AS value, {mas}, {ns}
FROM ({dense_grid_sql(panel_cte, horizons)}) WHERE in_panel"""


def trend_states_sql(panel_cte: str, measure: str,
                     horizons: Sequence[tuple[int, int]] = DEFAULT_HORIZONS) -> str:
    """DuckDB: ``date, symbol, eligible, trend`` of one measure."""
    tag = SUFFIX[measure]
    return (f"SELECT date, symbol, eligible_{tag} AS eligible, trend_{tag} AS trend "
            f"FROM ({classified_sql(panel_cte, horizons)})")
