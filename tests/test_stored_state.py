"""Jobs that continue from stored state, on a few landed files written out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from breadthlab import jobs
from breadthlab.sources import store

HEADER = "SYMBOL, SERIES, CLOSE_PRICE, DELIV_PER"
MONDAY, TUESDAY = "sec_bhavdata_full_04012021.csv", "sec_bhavdata_full_05012021.csv"


def at(day: int) -> dt.datetime:
    return dt.datetime(2021, 1, day, 20)


@pytest.fixture
def land(spark, tmp_path):
    """Writes the input tables from copies (file_id, file_name, source, landed_at, rows); returns their folder."""

    def write(name: str, copies: list[tuple]) -> str:
        folder = f"{tmp_path}/{name}"
        log = [(i, file, source, 0, landed) for i, file, source, landed, _ in copies]
        schema = "file_id bigint, file_name string, source string, segment int, landed_at timestamp_ntz"
        spark.createDataFrame(log, schema).write.parquet(f"{folder}/dayfile_manifest.parquet")
        lines = [(i, n, line) for i, *_, rows in copies for n, line in enumerate([HEADER, *rows])]
        spark.createDataFrame(lines, "file_id bigint, line_no int, line string").write.parquet(f"{folder}/dayfile_lines.parquet")
        return folder

    return write


FIRST = [(1, MONDAY, "primary", at(4), ["A, EQ, 10.5, 40", "B, EQ, 7, -"]), (2, TUESDAY, "primary", at(5), ["A, EQ, 11, 41"])]
EMPTIED = [*FIRST, (3, TUESDAY, "primary", at(6), [])]


def panel(df) -> list[tuple]:
    return sorted((str(r.date), r.symbol, float(r.close_price), r.deliv_per and float(r.deliv_per)) for r in df.collect())


def test_a_day_whose_newest_copy_is_empty_leaves_the_store(spark, land, tmp_path):
    kept = f"{tmp_path}/store"
    assert len(panel(jobs.ingest_day_files(spark, land("first", FIRST), kept))) == 3
    later = land("later", EMPTIED)
    assert panel(jobs.ingest_day_files(spark, later, kept)) == panel(jobs.ingest_day_files(spark, later))
    assert panel(store.panel_from_store(spark, kept)) == [("2021-01-04", "A", 10.5, 40.0), ("2021-01-04", "B", 7.0, None)]
    stored = jobs.clean_day_store(spark, later).where("symbol = 'A'").first()
    assert [(f.name, f.value.strip()) for f in stored.fields] == [("SYMBOL", "A"), ("SERIES", "EQ"), ("CLOSE_PRICE", "10.5"), ("DELIV_PER", "40")]


def test_resuming_after_an_empty_first_run(spark, land, tmp_path):
    folder, kept = land("first", FIRST), f"{tmp_path}/store"
    result = panel(jobs.resume_ingest(spark, folder, dt.datetime(2020, 1, 1), kept))
    assert len(result) == 3
    jobs.ingest_pending(spark, *dayfiles_of(spark, folder), kept)
    assert panel(store.panel_from_store(spark, kept)) == result


def dayfiles_of(spark, folder):
    return tuple(spark.read.parquet(f"{folder}/dayfile_{name}.parquet") for name in ("manifest", "lines"))


def test_the_landing_table_takes_later_copies(spark, land, tmp_path):
    table = f"{tmp_path}/landings"
    jobs.latest_landings(spark, land("first", FIRST), table)
    newest = {r.file_name: (r.file_id, r.superseded) for r in jobs.latest_landings(spark, land("later", EMPTIED), table).collect()}
    assert newest == {MONDAY: (1, 0), TUESDAY: (3, 1)}


def test_unknown_sources_never_supply_a_day(spark, land):
    copies = [*FIRST, (3, MONDAY, "rumour", at(6), ["A, EQ, 99, 1"])]
    assert panel(jobs.panel_as_known_at(spark, land("first", copies))) == panel(jobs.panel_as_known_at(spark, land("same", FIRST)))


def test_cut_off_times_ignore_the_time_zone(spark, land, monkeypatch):
    import time

    folder, results = land("first", FIRST), []
    for zone in ("UTC", "Asia/Kolkata"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        results.append(panel(jobs.panel_as_known_at(spark, folder, dt.datetime(2021, 1, 4, 20))))
    monkeypatch.undo()
    time.tzset()
    assert results[0] == results[1] and len(results[0]) == 2


def test_no_data_is_an_error(spark, land, tmp_path):
    with pytest.raises(ValueError, match="no data"):
        jobs.ingest_day_files(spark, land("empty", [(1, MONDAY, "primary", at(4), [])]))


def test_a_folder_of_files_gives_the_same_panel(spark, land, tmp_path):
    for _, name, source, _, rows in FIRST:
        folder = tmp_path / "files" / source / "0"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("\n".join([HEADER, *rows]) + "\n")
    assert panel(jobs.ingest_csv_folder(spark, f"file://{tmp_path}/files")) == panel(jobs.ingest_day_files(spark, land("first", FIRST)))


def weekdays(count: int) -> list[dt.date]:
    every = (dt.date(2021, 1, 4) + dt.timedelta(days=i) for i in range(count * 2))
    return [day for day in every if day.weekday() < 5][:count]


@pytest.fixture
def long_history(land):
    """260 trading days: A rises, B stays flat, and HUGE is as large as a price can be and falls on the last day."""
    days, copies = weekdays(260), []
    for i, day in enumerate(days):
        huge = "99999999999998" if i == 259 else "99999999999999"
        rows = [f"A, EQ, {i + 1}, 5", "B, EQ, 3.1, 5", f"HUGE, EQ, {huge}, 5"]
        copies.append((i, f"sec_bhavdata_full_{day:%d%m%Y}.csv", "primary", dt.datetime.combine(day, dt.time(20)), rows))
    return land("long", copies), days


def test_very_large_prices_are_classified(spark, long_history):
    folder, days = long_history
    states = jobs.price_trend_states(spark, folder).where(F.col("date") == F.lit(days[-1])).collect()
    assert {r.symbol: r.trend for r in states} == {"A": "bullish", "B": "sideways", "HUGE": "bearish"}


def test_an_existing_breadth_table_only_grows(spark, long_history, tmp_path):
    folder, days = long_history
    table, cutoff = f"{tmp_path}/breadth", days[250]
    assert jobs.incremental_breadth_update(spark, folder, cutoff, table).count() == 9
    before = sorted(map(str, spark.read.parquet(table).collect()))
    assert jobs.incremental_breadth_update(spark, folder, cutoff, table).count() == 9
    assert sorted(map(str, spark.read.parquet(table).collect())) == before


def test_reports_leave_their_files(spark, long_history, tmp_path):
    folder, days = long_history
    daily = jobs.breadth_reports(spark, folder, days[-1], f"{tmp_path}/reports").orderBy("date").collect()
    written = spark.read.text(f"{tmp_path}/reports/daily").collect()
    assert len(written) == len(daily) + 1 and written[-1].value.startswith(f"{days[-1]},1,1,1,3,33.33,33.33,33.33,")
    months = spark.read.option("header", True).csv(f"{tmp_path}/reports/monthly")
    assert months.columns[0] == "date" and [r.date for r in months.collect()][-1] == f"{days[-1]:%b-%y}"
    audit = spark.read.parquet(f"{tmp_path}/reports/clean-store-audit")
    assert audit.where("loaded").count() == 260


def test_landings_count_the_same_in_parts_and_all_at_once(spark, land, tmp_path):
    copies = [(i, MONDAY if i % 2 else TUESDAY, "primary", at(5 + i % 3), []) for i in range(7)]
    everything, table = land("all", copies), f"{tmp_path}/landings"
    for n, part in enumerate([copies[:3], copies[2:6], [copies[6], copies[0]]]):
        found = jobs.latest_landings(spark, land(f"part{n}", part), table).collect()
    assert sorted(found) == sorted(jobs.latest_landings(spark, everything).collect())
    assert {r.file_name: r.superseded for r in found} == {MONDAY: 2, TUESDAY: 3}


def test_a_run_that_stops_halfway_hides_no_days(spark, land, tmp_path, monkeypatch):
    kept = f"{tmp_path}/store"
    before = panel(jobs.ingest_day_files(spark, land("first", FIRST), kept))

    def stop(*_):
        raise KeyboardInterrupt

    later = land("later", [*FIRST, (3, TUESDAY, "primary", at(6), ["A, EQ, 12, 41", "B, EQ, 7, 1"])])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store, "by_symbol", stop)
        jobs.ingest_day_files(spark, later, kept)
    assert panel(store.panel_from_store(spark, kept)) == before
    assert len(panel(jobs.ingest_day_files(spark, later, kept))) == 4


def test_the_audit_of_a_store_reads_its_record_only(spark, land, tmp_path):
    folder, kept = land("first", FIRST), f"{tmp_path}/store"
    jobs.ingest_day_files(spark, folder, kept)
    audited = jobs.ingest_audit(spark, folder, kept)
    assert not [name for name in audited.inputFiles() if "/rows/" in name]
    assert sorted(audited.collect()) == sorted(jobs.ingest_audit(spark, folder).collect())
    assert [(str(r.date), r.n_rows, r.trading_day) for r in audited.where("loaded").orderBy("date").collect()] == [
        ("2021-01-04", 2, 1), ("2021-01-05", 1, 2)
    ]


def test_new_dates_are_added_without_reading_old_files(spark, land, tmp_path):
    """Files too old for any window repeat a symbol here, which would fail the job if they were read."""

    def files(first_rows: list[str]) -> list[tuple]:
        return [
            (i, f"sec_bhavdata_full_{day:%d%m%Y}.csv", "primary", dt.datetime.combine(day, dt.time(20)),
             first_rows if i < 100 else [f"A, EQ, {i + 1}, 5", "B, EQ, 3.1, 5"])
            for i, day in enumerate(days)
        ]

    days, table = weekdays(380), f"{tmp_path}/breadth"
    whole = land("whole", files(["A, EQ, 1, 5", "B, EQ, 3.1, 5"]))
    jobs.full_history_breadth(spark, whole).where(F.col("date") <= F.lit(days[374])).write.parquet(table)
    found = jobs.incremental_breadth_update(spark, land("broken", files(["A, EQ, 1, 5", "A, EQ, 2, 5"])), days[374], table)
    expected = jobs.full_history_breadth(spark, whole).where(F.col("date") > F.lit(days[374]))
    assert sorted(found.collect()) == sorted(expected.collect()) and expected.count() == 5


def test_dates_emptied_since_make_the_update_read_everything(spark, long_history, tmp_path):
    """The table lists dates that no file has any more."""
    folder, days = long_history
    history = jobs.full_history_breadth(spark, folder)
    gone = [(day - dt.timedelta(days=400), *[0] * 4, *[0.0] * 3, *[0] * 4, *[0.0] * 3) for day in days[:130]]
    old = history.where(F.col("date") <= F.lit(days[254])).unionByName(spark.createDataFrame(gone, history.schema))
    old.write.parquet(f"{tmp_path}/breadth")
    found = jobs.incremental_breadth_update(spark, folder, days[254], f"{tmp_path}/breadth").collect()
    assert sorted(found) == sorted(history.where(F.col("date") > F.lit(days[254])).collect())
