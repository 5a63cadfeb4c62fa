-- Reading with the greatest obs_time per station and date, ties to the higher reading.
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
)
SELECT station, obs_date, temp FROM (
    SELECT station, obs_date, temp,
           row_number() OVER (PARTITION BY station, obs_date ORDER BY obs_time DESC, temp DESC) AS rn
    FROM obs)
WHERE rn = 1
