-- The first job's output: id = station + date, highest reading, as text.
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
daily AS (SELECT station || obs_date AS id, max(temp) AS temp FROM obs GROUP BY 1)
SELECT id, temp, id || chr(9) || temp::VARCHAR AS line FROM daily
