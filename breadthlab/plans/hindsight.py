"""Breadth without hindsight, and what late copies changed.

Both plans read the rows of all copies once and never run the whole analysis per evening or
per late copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breadthlab.operators.audit import delay_days
from breadthlab.operators.breadth import CLASS_COLUMNS, class_counts, combined_breadth
from breadthlab.operators.ingest import spread
from breadthlab.operators.trend import (
    DEFAULT_HORIZONS,
    MEASURES,
    SUFFIX,
    classify,
    eligible_expr,
    high_part,
    low_part,
    trend_expr,
    unscaled,
)
from breadthlab.operators.versions import chosen_by_view, choices_over_time, loaded_copies, rows_by_copy
from breadthlab.plans.breadth import Horizons
from breadthlab.sources.dayfiles import dated_copies, small_side, with_layout
from breadthlab.sources.store import materialize

COUNTS = (*CLASS_COLUMNS["p"][:4], *CLASS_COLUMNS["d"][:4])
# One in so many symbols is classified for every late copy.
WITNESSES = 64


def evening_spans(loaded: DataFrame, windows: list[int]) -> DataFrame:
    """Per copy, on which evenings its date lies inside each window that ends on the evening.

    ``loaded`` has one row per evening and copy known then. A copy's ``spans`` are runs of
    evenings (``start`` to before ``end``) per ``window``; ``on_time`` tells whether the copy
    supplied its date on that date's own evening.
    """
    place = F.dense_rank().over(Window.partitionBy("evening").orderBy(F.desc("date")))
    inside = loaded.withColumn("place", place).where(F.col("place") <= max(windows))
    reached = F.filter(F.array(*map(F.lit, windows)), lambda window: window >= F.col("place"))
    inside = inside.select("file_id", "date", "evening", F.explode(reached).alias("window"))
    number = F.row_number().over(Window.partitionBy("file_id", "window").orderBy("evening"))
    runs = inside.withColumn("run", F.date_sub("evening", number)).groupBy("file_id", "window", "run").agg(
        F.min("evening").alias("start"),
        F.date_add(F.max("evening"), 1).alias("end"),
        F.max(F.col("evening") == F.col("date")).alias("on_time"),
    )
    return runs.groupBy("file_id").agg(
        F.collect_list(F.struct("window", "start", "end")).alias("spans"), F.max("on_time").alias("on_time")
    )


def _changes(span: Column) -> Column:
    """A span as two changes of its window's sum: the row enters on its start and leaves on its end."""
    enters = F.struct(span["start"].alias("evening"), span["window"].alias("window"), F.lit(1).alias("sign"))
    leaves = F.struct(span["end"].alias("evening"), span["window"].alias("window"), F.lit(-1).alias("sign"))
    return F.array(enters, leaves)


def classified_each_evening(rows: DataFrame, spans: DataFrame, horizons: dict[str, Horizons]) -> DataFrame:
    """Each date's rows as known on its evening, classified by what was known of the past then.

    Every row version enters and leaves each window once. Running sums of these changes over
    the evenings, per symbol, are the window sums of all evenings in one pass.
    """
    itself = F.array(F.struct(F.col("date").alias("evening"), F.lit(0).alias("window"), F.lit(0).alias("sign")))
    changes = F.concat(F.flatten(F.transform("spans", _changes)), F.when(F.col("on_time"), itself).otherwise(F.slice(itself, 1, 0)))
    changes = rows.join(spans, "file_id").select("symbol", "close_price", "deliv_per", F.inline(changes))
    current = F.col("window") == 0
    sums = {"present": F.max(current)}
    for measure, windows in horizons.items():
        value, tag = F.col(MEASURES[measure]), SUFFIX[measure]
        sums[MEASURES[measure]] = F.max(F.when(current, value))
        for w, _ in windows:
            sign = F.when((F.col("window") == w) & value.isNotNull(), F.col("sign"))
            parts = {"h": sign * high_part(unscaled(value)), "l": sign * low_part(unscaled(value)), "n": sign}
            sums |= {f"{tag}_{part}{w}": F.coalesce(F.sum(change), F.lit(0)) for part, change in parts.items()}
    daily = changes.groupBy("symbol", "evening").agg(*[total.alias(name) for name, total in sums.items()])
    upto = Window.partitionBy("symbol").orderBy("evening").rowsBetween(Window.unboundedPreceding, 0)
    daily = daily.withColumns({name: F.sum(name).over(upto) for name in sums if name[:2] in ("p_", "d_")}).where("present")
    for measure, windows in horizons.items():
        value, tag = MEASURES[measure], SUFFIX[measure]
        daily = daily.withColumns({
            f"eligible_{tag}": eligible_expr(value, tag, windows), f"trend_{tag}": trend_expr(value, tag, windows)
        })
    return daily.withColumnRenamed("evening", "date")


def point_in_time_breadth(manifest: DataFrame, lines: DataFrame, start: dt.date, end: dt.date,
                          horizons: Horizons = DEFAULT_HORIZONS) -> DataFrame:
    """For each date from ``start`` to ``end``, its breadth as known on that evening.

    A copy is known on the evenings from the day on which it landed.
    """
    copies = materialize(with_layout(dated_copies(manifest), lines))
    choices = materialize(choices_over_time(copies, F.to_date("landed_at")))
    rows = materialize(rows_by_copy(copies.join(choices, "file_id", "left_semi"), lines, manifest))
    first = F.greatest("date", "since", F.lit(start))
    last = F.least(F.date_sub("until", 1), F.lit(end))
    evenings = F.explode(F.when(first <= last, F.sequence(first, last)))
    loaded = loaded_copies(choices.select("date", "file_id", evenings.alias("evening")), rows, ["evening"])
    spans = evening_spans(loaded, sorted({w for w, _ in horizons}))
    classified = classified_each_evening(rows, small_side(spans, manifest), {"price": horizons, "delivery": horizons})
    return combined_breadth(classified)


def late_views(copies: DataFrame, days: int) -> DataFrame:
    """The copies that supply each date before and after every late copy that changed its day.

    A copy is late if it landed more than ``days`` days after its date. Returns ``copy`` (the
    late one), ``file_date``, ``after`` (whether it has landed), ``date`` and ``file_id``.
    """
    late = copies.where(delay_days("landed_at", "date") > days).select(
        F.col("file_id").alias("copy"), F.col("landed_at").alias("at"), "date", "segment",
        F.explode(F.array(F.lit(False), F.lit(True))).alias("after"),
    )
    known = late.join(copies, ["date", "segment"]).where((F.col("landed_at") < F.col("at")) | (F.col("after") & (F.col("file_id") == F.col("copy"))))
    own = chosen_by_view(known, ["copy", "after"])
    supplied = late.join(own, ["copy", "after"], "left")
    effective = supplied.groupBy("copy").agg(
        F.max(F.when(~F.col("after"), F.col("file_id"))).alias("old"), F.max(F.when(F.col("after"), F.col("file_id"))).alias("new")
    )
    supplied = materialize(supplied.join(effective.where(~F.col("old").eqNullSafe(F.col("new"))), "copy", "left_semi"))
    own = supplied.select("copy", F.col("date").alias("file_date"), "after", "date", "file_id").where(F.col("file_id").isNotNull())
    others = choices_over_time(copies, F.col("landed_at")).select(F.col("date").alias("day"), F.col("segment").alias("part"), "file_id", "since", "until")
    meanwhile = (F.col("since") < F.col("at")) & (F.col("until").isNull() | (F.col("at") <= F.col("until")))
    elsewhere = (F.col("day") != F.col("date")) | (F.col("part") != F.col("segment"))
    others = others.join(F.broadcast(supplied.drop("file_id")), meanwhile & elsewhere)
    return own.union(others.select("copy", F.col("date").alias("file_date"), "after", F.col("day").alias("date"), "file_id"))


def changed_symbols(near: DataFrame, rows: DataFrame) -> DataFrame:
    """The symbols whose rows a late copy changes (``copy, symbol``), if it leaves the trading dates as they are.

    Of all other symbols such a copy moves no average. ``near`` is that of :func:`breadth_changes`.
    """
    dates = near.where("date = file_date").groupBy("copy").agg(F.count_distinct("after").alias("views")).where("views = 2")
    swapped = near.where("date = file_date").groupBy("copy", "file_id").agg(F.count("*").alias("views")).where("views = 1")
    swapped = swapped.join(dates.select("copy"), "copy", "left_semi").select("copy", "file_id")
    return rows.select("symbol", "file_id").join(F.broadcast(swapped), "file_id").select("symbol", "copy").distinct()


def breadth_changes(rows: DataFrame, near: DataFrame, size: int, horizons: Horizons, symbols: DataFrame | None = None) -> DataFrame:
    """Per late copy and date, each breadth count before (``old``) and after it landed (``new``).

    ``near`` has the copies that supply the dates around each late copy in both views, with the
    place of the date in ``day_idx``. About ``size`` rows are classified, one for each view,
    symbol and date. With ``symbols``, only these count for each late copy, and one in ``WITNESSES``
    of all others.
    """
    view = ["copy", "file_date", "after"]
    views = near.groupBy("file_id").agg(F.collect_list(F.struct(*view, "day_idx")).alias("views"))
    panel = spread(rows, size, "symbol").join(F.broadcast(views), "file_id")
    if symbols is not None:
        copies = spread(symbols, size, "symbol").groupBy("symbol").agg(F.collect_set("copy").alias("copies"))
        own = F.filter("views", lambda x: F.array_contains("copies", x["copy"]))
        witness = F.pmod(F.xxhash64("symbol"), F.lit(WITNESSES)) == 0
        panel = panel.join(copies.hint("merge"), "symbol", "left").withColumn("views", F.when(witness, F.col("views")).otherwise(own))
    panel = panel.select("symbol", "date", "close_price", "deliv_per", F.inline("views"))
    classified = classify(panel, {"price": horizons, "delivery": horizons}, partition=view, keep=view)
    daily = class_counts(classified.where(F.col("date") >= F.col("file_date")), view)
    sides = {"old": ~F.col("after"), "new": F.col("after")}
    return daily.groupBy("copy", "date", "file_date").agg(*[
        F.struct(*[F.sum(F.when(side, F.col(c)).otherwise(0)).alias(c) for c in COUNTS]).alias(name) for name, side in sides.items()
    ])


def late_copy_impact(manifest: DataFrame, lines: DataFrame, days: int = 7,
                     horizons: Horizons = DEFAULT_HORIZONS) -> DataFrame:
    """Per late copy, the daily breadth rows that it changed when it landed.

    A changed day moves only the windows that hold it, so each late copy needs the dates
    within the longest window around its own, before and after it landed. If the trading dates
    stay as they are, it needs only the symbols whose rows it changes. Whether a date has a
    breadth row at all can depend on the others: some of them are classified as witnesses, and
    where these leave it open, all are.
    """
    copies = materialize(with_layout(dated_copies(manifest), lines))
    views = materialize(late_views(copies, days))
    rows = materialize(rows_by_copy(copies.join(views, "file_id", "left_semi"), lines, manifest))
    view = ["copy", "file_date", "after"]
    place = F.dense_rank().over(Window.partitionBy(*view).orderBy("date")).alias("day_idx")
    near = loaded_copies(views, rows, view).select("*", place)
    own = F.max(F.when(F.col("date") <= F.col("file_date"), F.col("day_idx"))).over(Window.partitionBy(*view))
    near = near.withColumn("own", F.coalesce(own, F.lit(0)))
    reach = max(w for w, _ in horizons)
    near = materialize(near.where(F.abs(F.col("day_idx") - F.col("own")) < reach).select(*view, "date", "file_id", "day_idx"))
    symbols = materialize(changed_symbols(near, rows))
    some = near.join(F.broadcast(symbols.select("copy").distinct()), "copy", "left_semi")
    per_copy = rows.count() / max(1, rows.select("file_id").distinct().count())
    size = 4 * reach * symbols.count() + int(some.count() * per_copy / WITNESSES)
    changes = materialize(breadth_changes(rows, some, size, horizons, symbols).where("old != new"))
    unclear = changes.where("old.total_p = 0 or new.total_p = 0").select("copy").distinct()
    settled = symbols.select("copy").distinct().join(unclear, "copy", "left_anti")
    others = materialize(near.join(F.broadcast(settled), "copy", "left_anti"))
    rest = breadth_changes(rows, others, int(others.count() * per_copy), horizons)
    changes = changes.join(F.broadcast(settled), "copy", "left_semi").unionByName(rest)
    old, new = F.col("old"), F.col("new")

    def shown(side: Column, count: str) -> Column:
        return F.when(side["total_p"] > 0, side[count]).otherwise(0)

    return changes.select(
        F.col("copy").alias("file_id"), "date", "file_date",
        F.when(old["total_p"] == 0, "added").when(new["total_p"] == 0, "removed").otherwise("changed").alias("change"),
        *[(shown(new, c) - shown(old, c)).alias(c) for c in COUNTS],
    ).where(F.greatest(*[F.abs(c) for c in COUNTS]) > 0)
