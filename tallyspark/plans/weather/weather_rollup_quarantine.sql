SELECT record, source_file, ingested_at,
       CASE WHEN length(record) < 92 THEN 'short' ELSE 'bad_temp' END AS reason
FROM weather_raw
WHERE length(record) < 92 OR NOT regexp_full_match(substr(record, 88, 5), '[+-]?[0-9]+')
