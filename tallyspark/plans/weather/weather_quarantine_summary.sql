-- Unusable weather lines by source file and reason.
WITH raw AS (
    SELECT record AS b,
           source_file, ingested_at
    FROM weather_raw
),
flagged AS (
    SELECT source_file, ingested_at,
           CASE WHEN length(b) < 92 THEN 'short'
                WHEN NOT regexp_full_match(substr(b, 88, 5), '[+-]?[0-9]+') THEN 'bad_temp'
                WHEN TRY_CAST(substr(b, 88, 5) AS INTEGER) = 9999 THEN 'sentinel' END AS reason
    FROM raw
)
SELECT source_file, reason, count(*)::BIGINT AS lines, min(ingested_at) AS first_ingested,
       max(ingested_at) AS last_ingested
FROM flagged WHERE reason IS NOT NULL GROUP BY source_file, reason
