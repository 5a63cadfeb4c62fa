-- Mean and population variance of real readings per station, identical rows once.
WITH raw AS (
    SELECT CASE WHEN suffix(record, chr(13)) THEN left(record, length(record) - 1) ELSE record END AS b
    FROM (SELECT DISTINCT record, source_file, ingested_at FROM weather_raw)
),
obs AS (
    SELECT substr(b, 5, 11) AS station, TRY_CAST(substr(b, 88, 5) AS INTEGER) AS temp
    FROM raw WHERE length(b) >= 92 AND regexp_full_match(substr(b, 88, 5), '[+-]?[0-9]+')
)
SELECT station, count(*)::BIGINT AS n, avg(temp)::DOUBLE AS mean, var_pop(temp::DOUBLE) AS variance
FROM obs WHERE temp <> 9999 GROUP BY station
