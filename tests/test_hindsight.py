"""Breadth as known on each evening, and the effect of late copies, against separate runs in plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from breadthlab.operators.ingest import MOST_ROWS
from breadthlab.plans.hindsight import breadth_changes, late_copy_impact, point_in_time_breadth

HORIZONS = ((3, 2), (5, 3), (8, 4))
SOURCES = ("stored", "primary", "archive")
HEADER = "SYMBOL, SERIES, CLOSE_PRICE, DELIV_PER"


def landed_files(seed: int, days: int) -> list[dict]:
    """Copies of daily files in two segments: late, repeated, truncated, from several sources, some with a repeated symbol."""
    made, copies = random.Random(seed), []
    for number in range(days):
        day = dt.date(2021, 1, 4) + dt.timedelta(days=number)
        for segment in (0, 1):
            for _ in range(made.choice([0, 1, 1, 2, 3])):
                delay = made.choice([0, 0, 0, 1, 2, 9, 12])
                symbols = [f"S{segment}{k}" for k in range(5) if made.random() < 0.9]
                if made.random() < 0.1:
                    symbols = []
                if made.random() < 0.08:
                    symbols.append(made.choice(["S00", "S10"]))
                rows = [
                    (s, made.choice(["EQ"] * 9 + ["BE"]), made.choice(["-", *range(10, 20)]), made.choice(["", *range(40, 50)]))
                    for s in symbols
                ]
                landed = dt.datetime.combine(day + dt.timedelta(days=delay), dt.time(made.choice([0, 20]), len(copies) % 60))
                copies.append({"id": len(copies), "day": day, "source": made.choice(SOURCES), "segment": segment,
                               "landed": landed, "header": made.random() < 0.95, "rows": rows})
    return copies


def panel_of(copies: list[dict]) -> dict[dt.date, dict]:
    """date -> symbol -> (close, delivery), from the copies that a view knows."""
    latest, chosen, panel, broken = {}, {}, {}, set()
    for copy in sorted(copies, key=lambda c: (c["landed"], c["id"])):
        latest[copy["day"], copy["segment"], copy["source"]] = copy
    for (day, segment, source), copy in latest.items():
        rank = SOURCES.index(source)
        if copy["rows"] and day.weekday() < 5 and rank < chosen.get((day, segment), (9,))[0]:
            chosen[day, segment] = rank, copy
    for (day, _), (_, copy) in chosen.items():
        for symbol, series, *values in copy["rows"] if copy["header"] else []:
            if series == "EQ":
                rows = panel.setdefault(day, {})
                broken |= {day} if symbol in rows else set()
                rows[symbol] = [v if isinstance(v, int) else None for v in values]
    return {day: rows for day, rows in panel.items() if day not in broken}


def breadth_of(panel: dict[dt.date, dict]) -> dict[dt.date, tuple]:
    """date -> bullish, bearish, sideways and total of price, then of delivery."""
    days, result = sorted(panel), {}
    for i, day in enumerate(days):
        counts = []
        for measure in (0, 1):
            trends = []
            for symbol, values in panel[day].items():
                value, above, below = values[measure], True, True
                for window, minimum in HORIZONS:
                    past = [panel[d][symbol][measure] for d in days[max(0, i + 1 - window) : i + 1] if symbol in panel[d]]
                    past = [x for x in past if x is not None]
                    if value is None or len(past) < minimum:
                        break
                    above, below = above and value * len(past) > sum(past), below and value * len(past) < sum(past)
                else:
                    trends.append((above, below))
            up, down = sum(a for a, _ in trends), sum(b for _, b in trends)
            counts += [up, down, len(trends) - up - down, len(trends)]
        if counts[3]:
            result[day] = tuple(counts)
    return result


@pytest.fixture
def land(spark):
    def tables(copies: list[dict]):
        log = [(c["id"], f"day_{c['day']:%d%m%Y}.csv", c["source"], c["segment"], c["landed"]) for c in copies]
        lines = []
        for c in copies:
            header = HEADER if c["header"] else HEADER.replace("CLOSE_PRICE", "LAST_PRICE")
            lines += [(c["id"], n, line) for n, line in enumerate([header, *(", ".join(map(str, row)) for row in c["rows"])])]
        schema = "file_id bigint, file_name string, source string, segment int, landed_at timestamp_ntz"
        return spark.createDataFrame(log, schema), spark.createDataFrame(lines + lines[:50], "file_id bigint, line_no int, line string")

    return tables


COUNTS = [f"{name}_{tag}" for tag in "pd" for name in ("bullish", "bearish", "sideways", "total")]


@pytest.mark.parametrize("seed", [1, 2])
def test_each_evening_equals_a_run_of_its_own(land, seed):
    copies = landed_files(seed, 50)
    start, end = dt.date(2021, 1, 8), dt.date(2021, 2, 19)
    result = point_in_time_breadth(*land(copies), start, end, HORIZONS).collect()
    expected = {}
    for number in range((end - start).days + 1):
        day = start + dt.timedelta(days=number)
        known = breadth_of(panel_of([c for c in copies if c["landed"].date() <= day]))
        expected |= {day: known[day]} if day in known else {}
    assert {row.date: tuple(row[c] for c in COUNTS) for row in result} == expected
    assert len(result) == len(expected) > 15


@pytest.mark.parametrize("seed", [1, 2])
def test_late_copies_change_what_two_runs_tell_apart(land, seed):
    copies = landed_files(seed, 45)
    result = late_copy_impact(*land(copies), 7, HORIZONS).collect()
    expected = {}
    for copy in copies:
        if copy["day"].weekday() > 4 or (copy["landed"] - dt.datetime.combine(copy["day"], dt.time())).days <= 7:
            continue
        earlier = [c for c in copies if c["landed"] < copy["landed"]]
        before, after = breadth_of(panel_of(earlier)), breadth_of(panel_of([*earlier, copy]))
        for day in before.keys() | after.keys():
            old, new = before.get(day, (0,) * 8), after.get(day, (0,) * 8)
            if old != new:
                change = "added" if day not in before else "removed" if day not in after else "changed"
                expected[copy["id"], day] = (copy["day"], change, *(b - a for a, b in zip(old, new)))
    found = {(row.file_id, row.date): (row.file_date, row.change, *(row[c] for c in COUNTS)) for row in result}
    assert found == expected
    assert len(result) == len(expected) > 20


def test_nothing_landed_gives_no_rows(land):
    copies = [c | {"rows": []} for c in landed_files(1, 5)]
    assert point_in_time_breadth(*land(copies), dt.date(2021, 1, 1), dt.date(2021, 2, 1)).collect() == []
    assert late_copy_impact(*land(copies)).collect() == []


def test_tasks_are_sized_by_the_rows_of_all_views(spark, capsys):
    rows = spark.createDataFrame([], "symbol string, date date, close_price decimal(18,4), deliv_per decimal(18,4), file_id bigint")
    near = spark.createDataFrame([], "copy bigint, file_date date, after boolean, date date, file_id bigint, day_idx int")
    breadth_changes(rows, near, 300 * MOST_ROWS, HORIZONS).explain("extended")
    assert "RepartitionByExpression [symbol" in (plan := capsys.readouterr().out) and "], 300" in plan
