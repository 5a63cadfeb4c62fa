WITH obs AS (
  SELECT substr(record, 5, 11) AS station, substr(record, 16, 8) AS obs_date, substr(record, 24, 4) AS obs_time,
         max(struct_pack(t := ingested_at, v := CAST(substr(record, 88, 5) AS INTEGER))).v AS temp
  FROM weather_raw
  WHERE length(record) >= 92 AND regexp_full_match(substr(record, 88, 5), '[+-]?[0-9]+')
  GROUP BY ALL
), days AS (
  SELECT station, obs_date, count(*) AS n, min(temp) AS low, max(temp) AS high
  FROM obs WHERE temp <> 9999 GROUP BY ALL
)
SELECT station, substr(obs_date, 1, 6) AS month, CAST(sum(n) AS BIGINT) AS n_obs, count(*) AS n_days,
       min(low) AS min_temp, max(high) AS max_temp, avg(high) AS mean_max
FROM days GROUP BY ALL
