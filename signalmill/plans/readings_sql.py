"""DuckDB queries equivalent to the electricity data preparation jobs for November 2024."""

READINGS = r"""
checked AS (
    SELECT *, if(regexp_full_match(period, '\d{4}-\d\d-\d\dT\d\d'), try_strptime(period, '%Y-%m-%dT%H'), NULL) AS hour,
           CASE WHEN respondent IS NULL OR type_name IS NULL THEN 'missing_key'
                WHEN hour IS NULL THEN 'bad_period'
                WHEN hour < TIMESTAMP '2024-11-01' OR hour >= TIMESTAMP '2024-12-01' THEN 'out_of_range'
                WHEN regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') IS NOT TRUE THEN 'bad_value' END AS fault
    FROM hourly_series),
winners AS (
    SELECT respondent, type_name, hour AS period, try_cast(value AS DOUBLE) AS value, fetched_at
    FROM checked WHERE fault IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY respondent, type_name, hour
        ORDER BY fetched_at DESC, try_cast(checked.value AS DOUBLE) DESC) = 1),
readings AS (SELECT * EXCLUDE (fetched_at) FROM winners)"""

SPLIT_READINGS = f"""{READINGS},
split_readings AS (
    SELECT *, row_number() OVER (PARTITION BY respondent, type_name ORDER BY period DESC) AS from_end,
           if(from_end <= 72, 'test', 'train') AS split
    FROM readings QUALIFY count(*) OVER (PARTITION BY respondent, type_name) > 96)"""

HOURLY_SERIES_INGEST = f"WITH {READINGS} SELECT * FROM readings"

HOURLY_SERIES_VALIDATION = f"""
WITH {READINGS}
SELECT type_name, coalesce(fault, if(copy = 1, 'kept', 'superseded')) AS verdict, count(*) AS n_rows
FROM (SELECT *, row_number() OVER (PARTITION BY respondent, type_name, period, fault) AS copy FROM checked)
GROUP BY ALL"""

HOURLY_SERIES_SORTED_EXPORT = f"""
WITH {READINGS}
SELECT row_number() OVER (ORDER BY respondent, period, type_name) AS row_no, respondent, period, type_name, value
FROM readings"""

METRIC_ROUTE_SPLIT = f"""
WITH {READINGS},
routes AS (
    SELECT unnest(['CO2 Emissions Consumed', 'CO2 Emissions Generated', 'CO2 Emissions Exported',
                   'CO2 Emissions Imported', 'Generated CO2 Emissions Rate']) AS type_name, 'additive' AS model
    UNION ALL
    SELECT unnest(['Consumed Electricity', 'Demand', 'Day-ahead demand forecast', 'Net generation',
                   'Total interchange']), 'lstm')
SELECT type_name, model, count(period) AS n_readings, count(DISTINCT respondent) AS n_respondents,
       min(period) AS first_period, max(period) AS last_period
FROM routes LEFT JOIN readings USING (type_name) GROUP BY ALL"""

SERIES_EXTENT = f"""
WITH {READINGS}
SELECT respondent, type_name, count(*) AS n_readings, min(period) AS first_period, max(period) AS last_period,
       min(value) AS min_value, max(value) AS max_value,
       date_diff('hour', min(period), max(period)) + 1 - count(*) AS missing_hours,
       count(*) > 96 AS fits_72, count(*) > 624 AS fits_600
FROM readings GROUP BY ALL"""

HOLDOUT_SPLIT = f"""
WITH {SPLIT_READINGS}
SELECT respondent, type_name, period, value, split, if(split = 'test', 73 - from_end, NULL)::INT AS step,
       from_end BETWEEN 73 AND 96 AS in_start_window,
       min(period) FILTER (split = 'test') OVER (PARTITION BY respondent, type_name) AS holdout_start
FROM split_readings"""

SLIDING_SEQUENCES = f"""
WITH {READINGS}
SELECT respondent, type_name, period, lag(period, 24) OVER series AS window_start,
       {", ".join(f"lag(value, {25 - position}) OVER series AS x{position:02d}" for position in range(1, 25))},
       value AS target
FROM readings WINDOW series AS (PARTITION BY respondent, type_name ORDER BY period)
QUALIFY window_start IS NOT NULL"""

MINMAX_SCALE_GLOBAL = f"""
WITH {READINGS}
SELECT *, min(value) OVER metric AS lo, max(value) OVER metric AS hi,
       if(hi = lo, 0, (value - lo) / (hi - lo)) AS scaled
FROM readings WINDOW metric AS (PARTITION BY type_name)"""

MINMAX_SCALE_BY_SERIES = f"""
WITH {SPLIT_READINGS},
ranges AS (
    SELECT respondent, type_name, min(value) AS lo, max(value) AS hi, if(hi = lo, 1, hi - lo) AS width
    FROM split_readings WHERE split = 'train' GROUP BY 1, 2)
SELECT respondent, type_name, period, split, value, lo, hi, (value - lo) / width AS scaled,
       least(greatest(scaled * width + lo, lo), hi) AS restored
FROM split_readings JOIN ranges USING (respondent, type_name)"""

DAY_AHEAD_ERROR_METRICS = f"""
WITH {READINGS}
SELECT respondent, count(*) AS n_hours, avg(abs(a.value - p.value)) AS mae,
       sqrt(avg((a.value - p.value) ^ 2)) AS rmse,
       if(count(DISTINCT a.value) > 1, 1 - avg((a.value - p.value) ^ 2) / var_pop(a.value), NULL) AS r_squared
FROM readings a JOIN readings p USING (respondent, period)
WHERE a.type_name = 'Demand' AND p.type_name = 'Day-ahead demand forecast' GROUP BY ALL"""

HOURLY_SERIES_REPAIR = f"""
WITH {READINGS},
offsets AS (SELECT *, abs(value - median(value) OVER (PARTITION BY respondent, type_name)) AS off FROM readings),
judged AS (
    SELECT *, median(off) OVER (PARTITION BY respondent, type_name) AS typical,
           if(typical > 0 AND off > 10 * typical, 'spike', 'kept') AS status
    FROM offsets),
kept AS (SELECT * FROM judged WHERE status = 'kept'),
hours AS (
    SELECT respondent, type_name, unnest(generate_series(min(period), max(period), INTERVAL 1 HOUR)) AS period
    FROM readings GROUP BY respondent, type_name)
SELECT h.*, coalesce(judged.status, 'missing') AS status, judged.value AS raw_value,
       if(a.period < b.period, a.value + (b.value - a.value) * epoch(h.period - a.period) / epoch(b.period - a.period),
          coalesce(a.value, b.value)) AS value
FROM hours h LEFT JOIN judged USING (respondent, type_name, period)
ASOF LEFT JOIN kept a ON a.respondent = h.respondent AND a.type_name = h.type_name AND h.period >= a.period
ASOF LEFT JOIN kept b ON b.respondent = h.respondent AND b.type_name = h.type_name AND h.period <= b.period"""
