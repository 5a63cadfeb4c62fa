-- The day's highest standing reading at every moment of a delivery; neighbouring equal values joined.
WITH obs AS (
    SELECT DISTINCT substr(record, 5, 11) AS station, substr(record, 16, 8) AS obs_date, substr(record, 24, 4) AS obs_time,
           CAST(substr(record, 88, 5) AS INTEGER) AS temp, ingested_at
    FROM weather_raw
    WHERE length(rtrim(record, chr(13))) >= 92 AND regexp_full_match(substr(record, 88, 5), '[+-]?[0-9]+')
),
moments AS (SELECT DISTINCT station, obs_date, ingested_at AS moment FROM obs),
standing AS (
    SELECT station, obs_date, moment, obs_time, max(struct_pack(i := ingested_at, t := temp)).t AS temp
    FROM moments JOIN obs USING (station, obs_date) WHERE ingested_at <= moment GROUP BY ALL
),
highest AS (SELECT station, obs_date, moment, max(temp) AS temp FROM standing GROUP BY ALL),
changes AS (SELECT *, lag(temp) OVER (PARTITION BY station, obs_date ORDER BY moment) AS before FROM highest)
SELECT station, obs_date, moment AS valid_from,
       lead(moment) OVER (PARTITION BY station, obs_date ORDER BY moment) AS valid_to, temp
FROM changes WHERE before IS DISTINCT FROM temp
