"""Reference SQL (DuckDB dialect) for results that SQL can state directly.

Each constant computes the same table as the library job of the same name,
over the raw tables registered as views under their own names. They are
independent checks of the Spark plans.
"""

from __future__ import annotations

from seriesflow.functions.text import DUTCH_MONTHS, DUTCH_WEEKDAYS

# The Unicode White_Space characters as an RE2 character class.
_WS = r"[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_STRIP = "regexp_replace(@x, '^" + _WS + "+|" + _WS + "+$', '', 'g')"
_LABEL = ("^[0-9]{4} (" + "|".join(DUTCH_WEEKDAYS) + ") [0-9]{1,2} (" + "|".join(DUTCH_MONTHS) + ")$")
_MONTH_CASE = "CASE " + " ".join(
    f"WHEN split_part(l, ' ', 4) = '{m}' THEN {i}" for i, m in enumerate(DUTCH_MONTHS, 1)) + " END"

# Records with their stripped label and the day it names (null if invalid).
_LABELLED = f"""
labelled AS (
  SELECT *, CASE WHEN regexp_matches(l, '{_LABEL}')
                  AND CAST(split_part(l, ' ', 3) AS INT) BETWEEN 1 AND
                      day(last_day(make_date(CAST(split_part(l, ' ', 1) AS INT), {_MONTH_CASE}, 1)))
             THEN make_date(CAST(split_part(l, ' ', 1) AS INT), {_MONTH_CASE},
                            CAST(split_part(l, ' ', 3) AS INT)) END AS label_day
  FROM (SELECT *, {_STRIP.replace("@x", "Perioden")} AS l FROM pump_prices)
)"""

DUPLICATE_RECORD_REPORT = """
SELECT ID, count(*) AS copies FROM pump_prices GROUP BY ID HAVING count(*) > 1
"""

ORPHAN_PUMP_RECORDS = """
SELECT p.outlet_id, count(*) AS records, min(published_at) AS first_published,
       max(published_at) AS last_published
FROM pump_prices p ANTI JOIN outlets o ON p.outlet_id = o.outlet_id
GROUP BY p.outlet_id
"""

HOLDOUT_DATES = """
WITH d AS (SELECT DISTINCT CAST(published_at AS DATE) AS as_of FROM pump_prices),
s AS (SELECT as_of, as_of - CAST(dayofweek(as_of) AS INT) AS sun FROM d)
SELECT as_of, sun - 27 AS "begin", sun - 28 AS train_end, sun - 20 AS test_start, sun - 7 AS test_end
FROM s
"""

PARSE_PERIOD_DATES = f"""
WITH {_LABELLED}
SELECT ID, outlet_id, label_day AS date FROM labelled
"""

QUARANTINE_BAD_PERIOD_LABELS = f"""
WITH {_LABELLED}
SELECT ID, outlet_id, Perioden, CASE WHEN Perioden IS NULL THEN 'null' ELSE 'unparseable' END AS reason
FROM labelled WHERE label_day IS NULL
"""

DAILY_MAX_RESAMPLE = f"""
WITH {_LABELLED}
SELECT outlet_id, label_day AS date, max(CASE WHEN isnan(BenzineEuro95_1) THEN NULL ELSE BenzineEuro95_1 END) AS Eu95
FROM labelled WHERE label_day IS NOT NULL GROUP BY outlet_id, label_day
"""

LATE_PUBLICATION_REPORT = f"""
WITH {_LABELLED}
SELECT outlet_id, CAST(date_trunc('month', label_day) AS DATE) AS month, count(*) AS records,
       count(*) FILTER (WHERE CAST(published_at AS DATE) - label_day > 7) AS late,
       CAST(max(CAST(published_at AS DATE) - label_day) AS INT) AS max_delay
FROM labelled WHERE label_day IS NOT NULL GROUP BY ALL
"""

REVISION_REPORT = f"""
WITH {_LABELLED},
obs AS (SELECT outlet_id, label_day AS date, published_at,
               CASE WHEN isnan(BenzineEuro95_1) THEN NULL ELSE BenzineEuro95_1 END AS v
        FROM labelled WHERE label_day IS NOT NULL)
SELECT outlet_id, date, count(*) AS records, count(DISTINCT v) AS "values", min(v) AS low,
       max(v) AS high, arg_max(v, (published_at, v)) FILTER (WHERE v IS NOT NULL) AS latest
FROM obs GROUP BY outlet_id, date HAVING count(DISTINCT v) >= 2
"""

# Quote dates: MM/dd/yyyy or yyyy-MM-dd after stripping, naming a real day.
_QUOTE_DAY = ("CAST(CASE WHEN regexp_matches(t, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN try_strptime(t, '%m/%d/%Y')"
              " WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(t, '%Y-%m-%d')"
              " END AS DATE)")

READ_EXCHANGE_RATES = f"""
SELECT currency, d AS date, CASE WHEN isnan(Price) THEN NULL ELSE Price END AS rate
FROM (SELECT *, {_QUOTE_DAY} AS d FROM (SELECT *, {_STRIP.replace("@x", "Date")} AS t FROM fx_rates))
WHERE d IS NOT NULL
"""

READ_CRUDE_QUOTES = f"""
SELECT grade, d AS date, CASE WHEN isnan(Price) THEN NULL ELSE Price END AS price,
       Open AS open, High AS high, Low AS low
FROM (SELECT *, {_QUOTE_DAY} AS d FROM (SELECT *, {_STRIP.replace("@x", "Date")} AS t FROM crude_quotes))
WHERE d IS NOT NULL
"""

# The rows of both quote exports under common names.
_BOTH_EXPORTS = """
both_exports AS (
  SELECT 'crude_quotes' AS source, grade AS series, Date, Price FROM crude_quotes
  UNION ALL SELECT 'fx_rates', currency, Date, Price FROM fx_rates)"""

IMPORT_QUOTE_EXPORTS = f"""
SELECT 'crude_quotes' AS source, grade AS series, date, price FROM ({READ_CRUDE_QUOTES})
UNION ALL SELECT 'fx_rates', currency, date, rate FROM ({READ_EXCHANGE_RATES})
"""

QUOTE_DATE_FORMAT_AUDIT = f"""
WITH {_BOTH_EXPORTS},
read AS (SELECT *, {_QUOTE_DAY} IS NOT NULL AS readable, t = Date AS plain, t LIKE '%/%' AS us
         FROM (SELECT *, {_STRIP.replace("@x", "Date")} AS t FROM both_exports))
SELECT source, series, count(*) AS rows, count(*) FILTER (readable AND plain AND us) AS us_dates,
       count(*) FILTER (readable AND plain AND NOT us) AS iso_dates, count(*) FILTER (readable AND NOT plain) AS padded,
       count(*) FILTER (NOT readable) AS unreadable
FROM read GROUP BY source, series
"""

QUOTE_VALUE_AUDIT = f"""
WITH {_BOTH_EXPORTS},
prices AS (SELECT source, series, count(*) FILTER (Price IS NULL) AS null_prices, count(*) FILTER (isnan(Price)) AS nan_prices,
                  count(*) FILTER (Price = 0) AS zero_prices, count(*) AS n FROM both_exports GROUP BY ALL),
different AS (SELECT 'crude_quotes' AS source, grade AS series, count(*) AS d FROM (SELECT DISTINCT * FROM crude_quotes) GROUP BY grade
              UNION ALL SELECT 'fx_rates', currency, count(*) FROM (SELECT DISTINCT * FROM fx_rates) GROUP BY currency),
repeated AS (SELECT source, series, count(*) AS r FROM (
  SELECT source, series, date FROM ({IMPORT_QUOTE_EXPORTS}) GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL)
SELECT source, series, null_prices, nan_prices, zero_prices, n - d AS extra_copies, coalesce(r, 0) AS repeated_dates
FROM prices JOIN different USING (source, series) LEFT JOIN repeated USING (source, series)
"""

OUTLETS_WITHOUT_COVARIATES = f"""
WITH crude AS ({READ_CRUDE_QUOTES}), rates AS ({READ_EXCHANGE_RATES})
SELECT outlet_id, CASE WHEN grade IS NULL THEN 'no grade' WHEN grade NOT IN (SELECT grade FROM crude) THEN 'no quotes'
                       WHEN currency NOT IN (SELECT currency FROM rates) THEN 'no rates' ELSE 'no common dates' END AS reason
FROM outlets o
WHERE NOT EXISTS (SELECT 1 FROM crude c JOIN rates r ON c.date = r.date WHERE c.grade = o.grade AND r.currency = o.currency)
"""

SERIES_COVERAGE_REPORT = f"""
WITH days AS (SELECT outlet_id, date, date - lag(date) OVER (PARTITION BY outlet_id ORDER BY date) - 1 AS gap
              FROM ({DAILY_MAX_RESAMPLE}) WHERE Eu95 IS NOT NULL)
SELECT outlet_id, min(date) AS first_date, max(date) AS last_date, max(date) - min(date) + 1 AS calendar_days,
       count(*) AS observed_days, coalesce(max(gap), 0) AS longest_gap
FROM days GROUP BY outlet_id
"""

DEDUPE_REDELIVERED_RECORDS = "SELECT DISTINCT * FROM pump_prices"

PUBLISHED_PRICE_HISTORY = f"""
WITH {_LABELLED},
published AS (SELECT outlet_id, label_day AS date, CAST(published_at AS DATE) AS day,
                     max(CASE WHEN isnan(BenzineEuro95_1) THEN NULL ELSE BenzineEuro95_1 END) AS price
              FROM labelled WHERE label_day IS NOT NULL GROUP BY ALL),
known AS (SELECT *, max(price) OVER (PARTITION BY outlet_id, date ORDER BY day) AS Eu95 FROM published)
SELECT outlet_id, date, Eu95, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY outlet_id, date ORDER BY min(day)) - 1 AS valid_to
FROM known GROUP BY outlet_id, date, Eu95
"""

CORRECT_SHIFTED_PRICES = f"""
WITH {_LABELLED},
records AS (SELECT DISTINCT ID, outlet_id, label_day AS date, BenzineEuro95_1 AS Eu95 FROM labelled
            WHERE label_day IS NOT NULL AND BenzineEuro95_1 IS NOT NULL AND NOT isnan(BenzineEuro95_1)),
levels AS (SELECT *, median(Eu95) OVER (PARTITION BY outlet_id, date_trunc('month', date)) AS level FROM records)
SELECT *, CASE WHEN Eu95 > level THEN Eu95 / 10 ELSE Eu95 * 10 END AS corrected FROM levels
WHERE level > 0 AND (Eu95 / level BETWEEN 7 AND 14 OR Eu95 / level BETWEEN 1.0 / 14 AND 1.0 / 7)
"""
