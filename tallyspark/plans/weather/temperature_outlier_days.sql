-- Daily maxima over three standard deviations from the station's mean in that month of the year.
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
usual AS (
    SELECT station, substr(obs_date, 5, 2) AS month, count(*)::BIGINT AS n, avg(temp) AS mean, stddev_pop(temp) AS sd
    FROM daily GROUP BY ALL
)
SELECT d.station, obs_date, temp, n, mean, sd, (temp - mean) / sd AS deviation
FROM daily d JOIN usual u ON d.station = u.station AND substr(obs_date, 5, 2) = month
WHERE abs(temp - mean) > 3 * sd
