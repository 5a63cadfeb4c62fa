-- Slope of the daily maxima over the years within each month, with its standard error.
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
days AS (
    SELECT station, substr(obs_date, 5, 2) AS month, substr(obs_date, 1, 4)::INTEGER AS t, max(temp) AS y
    FROM obs WHERE temp < 9999 AND regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
    GROUP BY station, obs_date
),
apart AS (
    SELECT station, month, t - avg(t) OVER w AS dt, y - avg(y) OVER w AS dy FROM days WINDOW w AS (PARTITION BY station, month)
),
sums AS (
    SELECT station, count(*) AS n, count(DISTINCT month) AS m, sum(dt * dy) AS ty, sum(dt * dt) AS tt FROM apart GROUP BY station
),
errors AS (
    SELECT station, sqrt(sum((dy - ty / tt * dt) ** 2) / any_value(n - m - 1) / any_value(tt)) AS e
    FROM apart JOIN sums USING (station) WHERE n > m + 1 AND tt > 1e-9 GROUP BY station
)
SELECT station, n::BIGINT AS n_days, CASE WHEN abs(ty / tt) > 1e-6 THEN ty / tt ELSE 0.0 END AS trend,
       CASE WHEN e > 1e-6 THEN e ELSE 0.0 END AS std_error
FROM sums JOIN errors USING (station)
