"""Which copy supplied a day at which time, and what every copy holds.

A day's rows can change long after the day: a copy lands late, is landed again, or comes
from a better source. Questions about what was known at some moment need all these versions
side by side. A *view* is the state of the landing log at one moment; it is described by the
copies that supply its dates, a small table, while the rows of all copies are read only once.

As in the panel, for each date and segment the latest landings compete and the preferred
source with data supplies the day. A date on which a view would repeat a symbol counts as not
loaded in that view.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breadthlab.operators.ingest import by_symbol, collapse_lines, equity_measures


def chosen_by_view(known: DataFrame, view: Sequence[str]) -> DataFrame:
    """The copy (``file_id``, or null) that supplies the day in each view.

    ``known`` holds the copies landed in each view, and ``view`` its key columns. These
    include what makes the day, a date and segment or the id of a copy for it.
    """
    newest = F.max_by(F.struct("file_id", "has_data", "priority"), F.struct("landed_at", "file_id"))
    latest = known.groupBy(*view, "file_name", "source").agg(newest.alias("newest")).select(*view, "newest.*")
    rank = F.when(F.col("has_data") & F.col("priority").isNotNull(), F.struct("priority", "file_id"))
    return latest.groupBy(*view).agg(F.min(rank)["file_id"].alias("file_id"))


def choices_over_time(copies: DataFrame, moment: Column) -> DataFrame:
    """For each date and segment, the copies that supplied it: ``file_id, since, until``.

    ``moment`` tells when a copy is known. A copy supplies the day from ``since`` on and no
    longer at ``until``, which is null for the last one. Few copies land for one day.
    """
    day = ["date", "segment"]
    copies = copies.withColumn("known", moment)
    moments = copies.select(*day, F.col("known").alias("since")).distinct()
    chosen = chosen_by_view(moments.join(copies, day).where("known <= since"), [*day, "since"])
    in_order = Window.partitionBy(*day).orderBy("since")
    changed = ~F.col("file_id").eqNullSafe(F.lag("file_id").over(in_order))
    chosen = chosen.withColumn("changed", changed).where("changed").drop("changed")
    return chosen.withColumn("until", F.lead("since").over(in_order)).where(F.col("file_id").isNotNull())


def rows_by_copy(copies: DataFrame, lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """The equity rows of each copy, one per symbol, partitioned by symbol.

    ``repeated`` marks a symbol that stands on several lines of the copy.
    """
    rows = by_symbol(equity_measures(copies, lines, manifest), lines.count())
    return collapse_lines(rows, ["symbol", "date", "segment", "file_id"])


def loaded_copies(supplied: DataFrame, rows: DataFrame, view: Sequence[str]) -> DataFrame:
    """Of the copies that supply dates in each view, those with rows, on dates that repeat no symbol.

    ``supplied`` has the columns of ``view``, ``date`` and ``file_id``; ``rows`` comes from
    :func:`rows_by_copy`.
    """
    day = [*view, "date"]
    held = supplied.join(rows.groupBy("file_id").agg(F.max("repeated").alias("repeated")), "file_id")
    copies = F.collect_set(F.struct("segment", "file_id"))
    shared = rows.groupBy("symbol", "date").agg(F.min("segment").alias("a"), F.max("segment").alias("b"), copies.alias("copies"))
    shared = shared.where("a < b").select("copies").distinct().select(F.explode("copies").alias("one"), "copies")
    clashes = shared.select("one", F.explode("copies").alias("other")).where("one.segment < other.segment")
    clashes = clashes.select(F.col("one.file_id").alias("file_id"), F.col("other.file_id").alias("other_id")).distinct()
    both = held.join(clashes, "file_id").select(*day, F.col("other_id").alias("file_id"))
    repeated = held.where("repeated").select(*day).union(both.join(held, [*day, "file_id"]).select(*day))
    return held.drop("repeated").join(repeated.distinct(), day, "left_anti")
