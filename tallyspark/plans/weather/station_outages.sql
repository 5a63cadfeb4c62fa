-- Runs of days without a real reading between a station's first and last day.
WITH raw AS (
    SELECT CASE WHEN suffix(record, chr(13)) THEN left(record, length(record) - 1) ELSE record END AS b,
           source_file, ingested_at
    FROM weather_raw
),
obs AS (
    SELECT substr(b, 5, 11) AS station, substr(b, 16, 8) AS obs_date, substr(b, 24, 4) AS obs_time,
           TRY_CAST(substr(b, 88, 5) AS INTEGER) AS temp,
           CASE WHEN length(b) > 92 THEN substr(b, 93, 1) END AS quality, ingested_at
    FROM raw
    WHERE length(b) >= 92 AND regexp_full_match(substr(b, 88, 5), '[+-]?[0-9]+')
),
daily AS (SELECT station, obs_date, max(temp) AS temp FROM obs WHERE temp <> 9999 GROUP BY station, obs_date),
days AS (SELECT DISTINCT station, try_strptime(obs_date, '%Y%m%d')::DATE AS day FROM daily),
spans AS (SELECT station, min(day) AS low, max(day) AS high FROM days GROUP BY station),
gaps AS (
    SELECT station, unnest(generate_series(low::TIMESTAMP, high::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM spans
    EXCEPT SELECT station, day FROM days
),
runs AS (SELECT *, day - (row_number() OVER (PARTITION BY station ORDER BY day))::INTEGER AS run FROM gaps)
SELECT station, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS days FROM runs GROUP BY station, run
