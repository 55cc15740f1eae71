"""DuckDB statements of what the jobs in :mod:`breadthlab.jobs` return.

They restate each job's rules over the input tables registered as views under their
own names (``dayfile_manifest``, ``dayfile_lines``, ``close_history_wide``,
``deliv_history_wide``). The windows are written differently from the Spark plan (a
dense date-by-symbol grid with ROWS frames), so the two cannot share a mistake. The
tests run both and compare. Jobs whose output is files rather than a fixed table
(the clean store, written matrices and report files) have no statement here.
"""

from __future__ import annotations

import datetime as dt

from breadthlab.operators.breadth import (
    CLASS_COLUMNS,
    DAILY_COLUMNS,
    PCT_COLUMNS,
    daily_breadth_sql,
    monthly_breadth_sql,
)
from breadthlab.operators.ingest import PANEL_CTE, _PLAIN
from breadthlab.operators.trend import DEFAULT_HORIZONS, classified_sql, moving_averages_sql, trend_states_sql

_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


def _measure(x: str) -> str:
    t = _trim(x)
    return f"CASE WHEN regexp_full_match({t}, {_PLAIN}) THEN TRY_CAST({t} AS DECIMAL(18,4)) END"


def panel_cte_landed_by(landed_by: dt.datetime | None) -> str:
    """The panel CTEs over the copies landed by ``landed_by`` (all copies if None)."""
    if landed_by is None:
        return PANEL_CTE
    return PANEL_CTE.replace(
        "FROM dayfile_manifest\n",
        f"FROM (SELECT * FROM dayfile_manifest WHERE landed_at <= TIMESTAMP '{landed_by:%Y-%m-%d %H:%M:%S}')\n",
        1,
    )


def _panel_sql(landed_by: dt.datetime | None = None) -> str:
    return f"WITH {panel_cte_landed_by(landed_by)} SELECT * FROM panel"


def _full_daily(horizons=DEFAULT_HORIZONS) -> str:
    return daily_breadth_sql(classified_sql(PANEL_CTE, horizons))


def _report_daily(as_of: dt.date, landed_by: dt.datetime | None = None, rounded: bool = True) -> str:
    start = as_of - dt.timedelta(days=745)
    report_start = as_of - dt.timedelta(days=364)
    cte = panel_cte_landed_by(landed_by) + (
        f", panel_cut AS (SELECT * FROM panel WHERE date BETWEEN DATE '{start}' AND DATE '{as_of}')"
    )
    daily = daily_breadth_sql(classified_sql(cte, DEFAULT_HORIZONS, source="panel_cut"))
    cols = ", ".join(
        f"round_even({c} * 100, 0) / 100 AS {c}" if rounded and c in PCT_COLUMNS else c for c in DAILY_COLUMNS
    )
    return (f"SELECT {cols} FROM ({daily}) "
            f"WHERE date BETWEEN DATE '{report_start}' AND DATE '{as_of}'")


AS_OF = dt.date(2021, 12, 31)
KNOWN_AT = dt.datetime(2021, 6, 30, 23, 59, 59)
RESUME_CUTOFF = dt.datetime(2020, 6, 30, 23, 59, 59)

PANEL_AS_KNOWN_AT_SQL = _panel_sql(KNOWN_AT)

RESUME_INGEST_SQL = f"""
WITH first_run AS ({_panel_sql(RESUME_CUTOFF)}),
all_copies AS ({_panel_sql()}),
spine AS (SELECT d::DATE AS date FROM generate_series(DATE '2019-01-01', DATE '2021-12-31', INTERVAL 1 DAY) t(d)
          WHERE isodow(d) < 6)
SELECT * FROM first_run
UNION ALL
SELECT * FROM all_copies
WHERE date IN (SELECT date FROM spine) AND date NOT IN (SELECT date FROM first_run)
"""

TRADING_CALENDAR_SQL = f"""WITH {PANEL_CTE}
SELECT date, (row_number() OVER (ORDER BY date))::INTEGER AS day_idx FROM (SELECT DISTINCT date FROM panel)"""

PRICE_MOVING_AVERAGES_SQL = moving_averages_sql(PANEL_CTE, "price")
DELIVERY_MOVING_AVERAGES_SQL = moving_averages_sql(PANEL_CTE, "delivery")
PRICE_TREND_STATES_SQL = trend_states_sql(PANEL_CTE, "price")
DELIVERY_TREND_STATES_SQL = trend_states_sql(PANEL_CTE, "delivery")
PRICE_DAILY_BREADTH_SQL = daily_breadth_sql(classified_sql(PANEL_CTE), ("p",))
DELIVERY_DAILY_BREADTH_SQL = daily_breadth_sql(classified_sql(PANEL_CTE), ("d",))
FULL_HISTORY_BREADTH_SQL = _full_daily()
CUSTOM_HORIZON_BREADTH_SQL = _full_daily(((20, 10), (50, 25), (100, 50)))
INCREMENTAL_BREADTH_UPDATE_SQL = f"SELECT * FROM ({_full_daily()}) WHERE date > DATE '2021-06-30'"
BREADTH_FOR_RANGE_SQL = (
    f"SELECT * FROM ({_full_daily()}) WHERE date BETWEEN DATE '2021-03-01' AND DATE '2021-03-31'"
)

_CLASSIFIED = classified_sql(PANEL_CTE)

SYMBOL_COVERAGE_SQL = f"""SELECT symbol, min(date) AS first_date, max(date) AS last_date,
    count(*)::BIGINT AS n_rows, count(close_price)::BIGINT AS n_close, count(deliv_per)::BIGINT AS n_deliv,
    min(date) FILTER (WHERE eligible_p) AS first_price_eligible,
    min(date) FILTER (WHERE eligible_d) AS first_deliv_eligible
FROM ({_CLASSIFIED}) GROUP BY symbol"""

SYMBOL_TREND_RUNS_SQL = f"""WITH c AS ({_CLASSIFIED}),
cal AS (SELECT date, row_number() OVER (ORDER BY date) AS day_idx FROM (SELECT DISTINCT date FROM c)),
states AS (
    SELECT 'price' AS measure, symbol, date, trend_p AS trend FROM c WHERE trend_p IS NOT NULL
    UNION ALL
    SELECT 'delivery', symbol, date, trend_d FROM c WHERE trend_d IS NOT NULL
),
islands AS (
    SELECT s.*, cal.day_idx - row_number() OVER (PARTITION BY measure, symbol, trend ORDER BY s.date) AS island
    FROM states s JOIN cal USING (date)
)
SELECT measure, symbol, trend, min(date) AS start_date, max(date) AS end_date, count(*)::BIGINT AS days
FROM islands GROUP BY measure, symbol, trend, island"""

DELIVERY_ZERO_DAYS_SQL = f"SELECT date, total_p FROM ({_full_daily()}) WHERE total_d = 0"

DROPPED_DATES_SQL = f"""SELECT date, count(*)::BIGINT AS n_rows, count(close_price)::BIGINT AS n_close,
    (count(*) FILTER (WHERE eligible_d))::BIGINT AS deliv_eligible
FROM ({_CLASSIFIED}) GROUP BY date HAVING count(*) FILTER (WHERE eligible_p) = 0"""

ELIGIBILITY_COUNTS_SQL = f"""SELECT date, 'price' AS measure, count(*)::BIGINT AS n_rows,
    count(close_price)::BIGINT AS n_values, (count(*) FILTER (WHERE eligible_p))::BIGINT AS n_eligible
FROM ({_CLASSIFIED}) GROUP BY date
UNION ALL
SELECT date, 'delivery', count(*)::BIGINT, count(deliv_per)::BIGINT,
    (count(*) FILTER (WHERE eligible_d))::BIGINT
FROM ({_CLASSIFIED}) GROUP BY date"""

BREADTH_REPORTS_SQL = _report_daily(AS_OF)
MONTHLY_BREADTH_REPORT_SQL = monthly_breadth_sql(_report_daily(AS_OF, rounded=False))
def _section_sql(tag: str) -> str:
    labels = ("Avg Bull", "Avg Bear", "Avg Side", "Avg Total", "Bull %", "Bear %", "Side %")
    cols = ", ".join(f'{c} AS "{label}"' for c, label in zip(CLASS_COLUMNS[tag], labels))
    return f"SELECT month_end, month, {cols} FROM ({MONTHLY_BREADTH_REPORT_SQL})"


PRICE_REPORT_SECTION_SQL = _section_sql("p")
DELIVERY_REPORT_SECTION_SQL = _section_sql("d")
MONTHLY_BREADTH_ALL_HISTORY_SQL = monthly_breadth_sql(_full_daily())
DAILY_REPORT_PREVIEW_SQL = f"SELECT * FROM ({_report_daily(AS_OF)}) ORDER BY date LIMIT 5"
BREADTH_AS_KNOWN_AT_SQL = _report_daily(dt.date(2021, 6, 30), KNOWN_AT)


def _month_ends(year: int) -> list[dt.date]:
    return [
        (dt.date(year, m + 1, 1) if m < 12 else dt.date(year + 1, 1, 1)) - dt.timedelta(days=1)
        for m in range(1, 13)
    ]


MONTHLY_REPORTS_BY_AS_OF_SQL = "\nUNION ALL\n".join(
    f"SELECT DATE '{a}' AS as_of, * FROM ({monthly_breadth_sql(_report_daily(a, rounded=False))})"
    for a in _month_ends(2021)
)


def _unpivot_sql(table: str, value: str) -> str:
    return f"""WITH hdr AS (
    SELECT unnest(string_split(line, ',')) AS symbol,
           unnest(generate_series(1, len(string_split(line, ',')))) AS pos
    FROM {table} WHERE line_no = 0
),
data AS (
    SELECT string_split(line, ',') AS cells FROM {table} WHERE line_no > 0
)
SELECT try_strptime(cells[1], '%Y-%m-%d')::DATE AS date, hdr.symbol, {_measure('cells[hdr.pos]')} AS {value}
FROM data CROSS JOIN hdr
WHERE hdr.pos > 1 AND try_strptime(cells[1], '%Y-%m-%d') IS NOT NULL"""


UNPIVOT_CLOSE_HISTORY_SQL = _unpivot_sql("close_history_wide", "close_price")
UNPIVOT_DELIV_HISTORY_SQL = _unpivot_sql("deliv_history_wide", "deliv_per")

ALIGN_HISTORY_SQL = f"""WITH c AS ({UNPIVOT_CLOSE_HISTORY_SQL}), d AS ({UNPIVOT_DELIV_HISTORY_SQL}),
common AS (SELECT date FROM c INTERSECT SELECT date FROM d)
SELECT coalesce(c2.date, d2.date) AS date, coalesce(c2.symbol, d2.symbol) AS symbol, c2.close_price, d2.deliv_per
FROM (SELECT * FROM c WHERE date IN (SELECT date FROM common)) c2
FULL JOIN (SELECT * FROM d WHERE date IN (SELECT date FROM common)) d2
  ON c2.date = d2.date AND c2.symbol = d2.symbol"""

HISTORY_AND_FILES_UNION_SQL = f"""SELECT 'stored' AS origin, * FROM ({ALIGN_HISTORY_SQL})
UNION ALL SELECT 'files' AS origin, * FROM ({_panel_sql()})"""

REFRESH_HISTORY_SQL = f"""WITH stored AS ({ALIGN_HISTORY_SQL}), files AS ({_panel_sql()})
SELECT * FROM stored
UNION ALL SELECT * FROM files WHERE date NOT IN (SELECT date FROM stored)"""

HISTORY_COVERAGE_SQL = f"""SELECT min(date) AS first_date, max(date) AS last_date,
    count(DISTINCT date)::BIGINT AS n_dates, count(DISTINCT symbol)::BIGINT AS n_symbols,
    count(*)::BIGINT AS n_rows, DATE '{AS_OF - dt.timedelta(days=745)}' AS required_start,
    count(*) = 0 OR min(date) > DATE '{AS_OF - dt.timedelta(days=745)}' AS too_short
FROM ({REFRESH_HISTORY_SQL})"""

PENDING_DATES_SQL = """SELECT d::DATE AS date
FROM generate_series(DATE '2018-01-01', DATE '2021-12-31', INTERVAL 1 DAY) t(d)
WHERE isodow(d) < 6 AND d::DATE NOT IN (
    SELECT try_strptime(split_part(line, ',', 1), '%Y-%m-%d')::DATE FROM close_history_wide
    WHERE line_no > 0 AND try_strptime(split_part(line, ',', 1), '%Y-%m-%d') IS NOT NULL)"""

CLOSE_MATRIX_ROUNDTRIP_SQL = f"""WITH {PANEL_CTE}
SELECT d.date, s.symbol, p.close_price
FROM (SELECT DISTINCT date FROM panel) d CROSS JOIN (SELECT DISTINCT symbol FROM panel) s
LEFT JOIN panel p ON p.date = d.date AND p.symbol = s.symbol"""

_SPINE = """spine AS (SELECT d::DATE AS date FROM generate_series(DATE '2019-01-01', DATE '2021-12-31', INTERVAL 1 DAY) t(d)
          WHERE isodow(d) < 6)"""

INGEST_AUDIT_SQL = f"""WITH {PANEL_CTE}, {_SPINE},
per_date AS (SELECT date, count(*) AS n FROM panel GROUP BY date)
SELECT s.date, p.n IS NOT NULL AS loaded, coalesce(p.n, 0)::BIGINT AS n_rows,
    CASE WHEN p.n IS NOT NULL THEN (count(p.n) OVER (ORDER BY s.date ROWS UNBOUNDED PRECEDING))::INTEGER END
      AS trading_day
FROM spine s LEFT JOIN per_date p USING (date)"""

FILE_QUALITY_REPORT_SQL = f"""WITH {PANEL_CTE},
per_copy AS (
    SELECT file_id, count(*) AS data_lines,
        count(*) FILTER (WHERE {_trim('series_raw')} = 'EQ') AS eq_rows,
        count(*) FILTER (WHERE {_trim('series_raw')} = 'EQ' AND list_contains(names, 'CLOSE_PRICE')
                         AND NOT coalesce(regexp_full_match({_trim('close_text')}, {_PLAIN}), false)) AS bad_close,
        count(*) FILTER (WHERE {_trim('series_raw')} = 'EQ' AND list_contains(names, 'DELIV_PER')
                         AND NOT coalesce(regexp_full_match({_trim('deliv_text')}, {_PLAIN}), false)) AS bad_deliv
    FROM cells_by_name GROUP BY file_id
)
SELECT c.file_id, c.date, c.source, c.segment, coalesce(p.data_lines, 0)::BIGINT AS data_lines,
    coalesce(p.eq_rows, 0)::BIGINT AS eq_rows,
    coalesce(list_contains(c.names, 'CLOSE_PRICE'), false) AS has_close,
    coalesce(list_contains(c.names, 'DELIV_PER'), false) AS has_deliv,
    coalesce(p.bad_close, 0)::BIGINT AS bad_close, coalesce(p.bad_deliv, 0)::BIGINT AS bad_deliv,
    c.file_id IN (SELECT file_id FROM chosen) AS chosen
FROM copies c LEFT JOIN per_copy p USING (file_id)"""

REJECTED_COPIES_SQL = f"""WITH {PANEL_CTE},
contributing AS (SELECT DISTINCT file_id FROM equity_lines),
profiled AS (
    SELECT m.file_id, m.file_name, m.source,
        m.file_id IN (SELECT file_id FROM latest_copies) AS latest,
        try_strptime(regexp_extract(m.file_name, '(^|[^0-9])([0-9]{{8}})([^0-9]|$)', 2), '%d%m%Y')::DATE AS d,
        coalesce(p.has_data, false) AS has_data,
        list_transform(string_split(p.header, ','), lambda x: {_trim('x')}) AS names
    FROM dayfile_manifest m LEFT JOIN copy_profiles p USING (file_id)
)
SELECT file_id, file_name, source,
    CASE WHEN NOT latest THEN 'superseded'
         WHEN d IS NULL THEN 'bad_name'
         WHEN isodow(d) >= 6 THEN 'weekend'
         WHEN NOT has_data THEN 'header_only'
         WHEN file_id NOT IN (SELECT file_id FROM chosen) THEN 'not_chosen'
         WHEN NOT (list_contains(names, 'SYMBOL') AND list_contains(names, 'SERIES')
                   AND list_contains(names, 'CLOSE_PRICE')) THEN 'missing_column'
         ELSE 'no_eq_rows' END AS reason
FROM profiled WHERE file_id NOT IN (SELECT file_id FROM contributing)"""

UNPARSABLE_VALUES_SQL = f"""WITH {PANEL_CTE},
rows AS (
    SELECT b.date, {_trim('b.symbol_raw')} AS symbol, b.names, b.close_text, b.deliv_text
    FROM cells_by_name b JOIN usable_chosen u USING (file_id)
    WHERE {_trim('b.series_raw')} = 'EQ'
)
SELECT DISTINCT date, symbol, 'CLOSE_PRICE' AS column, close_text AS text FROM rows
WHERE list_contains(names, 'CLOSE_PRICE') AND NOT coalesce(regexp_full_match({_trim('close_text')}, {_PLAIN}), false)
UNION ALL
SELECT DISTINCT date, symbol, 'DELIV_PER', deliv_text FROM rows
WHERE list_contains(names, 'DELIV_PER') AND NOT coalesce(regexp_full_match({_trim('deliv_text')}, {_PLAIN}), false)"""

SOURCE_DISAGREEMENTS_SQL = f"""WITH {PANEL_CTE},
closes AS (
    SELECT date, segment, {_trim('symbol_raw')} AS symbol, source, {_measure('close_text')} AS close
    FROM cells_by_name WHERE {_trim('series_raw')} = 'EQ' AND symbol_raw IS NOT NULL
)
SELECT date, segment, symbol, count(DISTINCT source)::BIGINT AS n_sources,
    min(close) AS min_close, max(close) AS max_close
FROM closes WHERE close IS NOT NULL GROUP BY ALL
HAVING count(DISTINCT source) >= 2 AND min(close) <> max(close)"""

LAYOUT_CENSUS_SQL = f"""WITH {PANEL_CTE}
SELECT array_to_string(names, ',') AS layout, count(*)::BIGINT AS n_copies,
    bool_or(list_contains(names, 'CLOSE_PRICE')) AS has_close, bool_or(list_contains(names, 'DELIV_PER')) AS has_deliv
FROM copies WHERE header IS NOT NULL GROUP BY 1"""

STILL_PENDING_DATES_SQL = f"""WITH {PANEL_CTE}, {_SPINE},
named AS (
    SELECT try_strptime(regexp_extract(file_name, '(^|[^0-9])([0-9]{{8}})([^0-9]|$)', 2), '%d%m%Y')::DATE AS date
    FROM dayfile_manifest
)
SELECT s.date, (SELECT count(*) FROM named n WHERE n.date = s.date)::BIGINT AS n_copies
FROM spine s WHERE s.date NOT IN (SELECT date FROM panel)"""

LATE_LANDINGS_SQL = f"""WITH {PANEL_CTE}
SELECT file_id, date, source, segment, landed_at,
    floor((epoch_us(landed_at) - epoch_us(date::TIMESTAMP)) / 86400000000)::BIGINT AS delay_days
FROM counted_copies
WHERE floor((epoch_us(landed_at) - epoch_us(date::TIMESTAMP)) / 86400000000) > 7"""

DATE_MISMATCH_ROWS_SQL = f"""WITH {PANEL_CTE}
SELECT DISTINCT b.date, {_trim('b.symbol_raw')} AS symbol, b.cells[list_position(b.names, 'DATE1')] AS date1
FROM cells_by_name b JOIN usable_chosen u USING (file_id)
WHERE {_trim('b.series_raw')} = 'EQ' AND list_contains(b.names, 'DATE1')
  AND coalesce(try_strptime({_trim("b.cells[list_position(b.names, 'DATE1')]")}, '%d-%b-%Y')::DATE <> b.date, true)"""

REPEATED_LINES_SQL = """SELECT file_id, line_no, count(*)::BIGINT AS n, min(line) = max(line) AS same_text
FROM dayfile_lines GROUP BY file_id, line_no HAVING count(*) > 1"""

LANDING_LAG_BY_SOURCE_SQL = """WITH named AS (
    SELECT source, landed_at,
        try_strptime(regexp_extract(file_name, '(^|[^0-9])([0-9]{8})([^0-9]|$)', 2), '%d%m%Y')::DATE AS date
    FROM dayfile_manifest
), lags AS (
    SELECT source, date, (epoch_us(landed_at) - epoch_us(date::TIMESTAMP)) / 3600000000.0 AS lag_hours
    FROM named WHERE date IS NOT NULL
)
SELECT source, last_day(date) AS month_end, count(*)::BIGINT AS n_copies, min(lag_hours) AS min_lag_hours,
    max(lag_hours) AS max_lag_hours, avg(lag_hours) AS mean_lag_hours
FROM lags GROUP BY ALL"""


def all_statements() -> dict[str, str]:
    """Every statement, keyed by the job it restates."""
    from breadthlab.operators import ingest
    from breadthlab.plans import evidence
    from breadthlab.sources import dayfiles

    return {
        "latest_landings": dayfiles.LATEST_LANDINGS_SQL,
        "scan_day_files": dayfiles.SCAN_DAY_FILES_SQL,
        "prefer_source": dayfiles.PREFER_SOURCE_SQL,
        "normalize_fields": ingest.NORMALIZE_FIELDS_SQL,
        "filter_series": ingest.FILTER_SERIES_SQL,
        "duplicate_keys": ingest.DUPLICATE_KEYS_SQL,
        "ingest_day_files": ingest.INGEST_DAY_FILES_SQL,
        "resume_ingest": RESUME_INGEST_SQL,
        "panel_as_known_at": PANEL_AS_KNOWN_AT_SQL,
        "trading_calendar": TRADING_CALENDAR_SQL,
        "price_moving_averages": PRICE_MOVING_AVERAGES_SQL,
        "delivery_moving_averages": DELIVERY_MOVING_AVERAGES_SQL,
        "price_trend_states": PRICE_TREND_STATES_SQL,
        "delivery_trend_states": DELIVERY_TREND_STATES_SQL,
        "price_daily_breadth": PRICE_DAILY_BREADTH_SQL,
        "delivery_daily_breadth": DELIVERY_DAILY_BREADTH_SQL,
        "full_history_breadth": FULL_HISTORY_BREADTH_SQL,
        "custom_horizon_breadth": CUSTOM_HORIZON_BREADTH_SQL,
        "incremental_breadth_update": INCREMENTAL_BREADTH_UPDATE_SQL,
        "breadth_for_range": BREADTH_FOR_RANGE_SQL,
        "symbol_coverage": SYMBOL_COVERAGE_SQL,
        "symbol_trend_runs": SYMBOL_TREND_RUNS_SQL,
        "delivery_zero_days": DELIVERY_ZERO_DAYS_SQL,
        "dropped_dates": DROPPED_DATES_SQL,
        "eligibility_counts": ELIGIBILITY_COUNTS_SQL,
        "compare_horizons": evidence.COMPARE_HORIZONS_SQL,
        "price_delivery_agreement": evidence.PRICE_DELIVERY_AGREEMENT_SQL,
        "previous_close_breaks": evidence.PREVIOUS_CLOSE_BREAKS_SQL,
        "breadth_reports": BREADTH_REPORTS_SQL,
        "monthly_breadth_report": MONTHLY_BREADTH_REPORT_SQL,
        "monthly_breadth_all_history": MONTHLY_BREADTH_ALL_HISTORY_SQL,
        "price_report_section": PRICE_REPORT_SECTION_SQL,
        "delivery_report_section": DELIVERY_REPORT_SECTION_SQL,
        "daily_report_preview": DAILY_REPORT_PREVIEW_SQL,
        "monthly_reports_by_as_of": MONTHLY_REPORTS_BY_AS_OF_SQL,
        "breadth_as_known_at": BREADTH_AS_KNOWN_AT_SQL,
        "unpivot_close_history": UNPIVOT_CLOSE_HISTORY_SQL,
        "unpivot_deliv_history": UNPIVOT_DELIV_HISTORY_SQL,
        "align_history": ALIGN_HISTORY_SQL,
        "history_and_files_union": HISTORY_AND_FILES_UNION_SQL,
        "refresh_history": REFRESH_HISTORY_SQL,
        "history_coverage": HISTORY_COVERAGE_SQL,
        "pending_dates": PENDING_DATES_SQL,
        "close_matrix_roundtrip": CLOSE_MATRIX_ROUNDTRIP_SQL,
        "ingest_audit": INGEST_AUDIT_SQL,
        "file_quality_report": FILE_QUALITY_REPORT_SQL,
        "rejected_copies": REJECTED_COPIES_SQL,
        "unparsable_values": UNPARSABLE_VALUES_SQL,
        "source_disagreements": SOURCE_DISAGREEMENTS_SQL,
        "layout_census": LAYOUT_CENSUS_SQL,
        "still_pending_dates": STILL_PENDING_DATES_SQL,
        "late_landings": LATE_LANDINGS_SQL,
        "date_mismatch_rows": DATE_MISMATCH_ROWS_SQL,
        "repeated_lines": REPEATED_LINES_SQL,
        "landing_lag_by_source": LANDING_LAG_BY_SOURCE_SQL,
    }

