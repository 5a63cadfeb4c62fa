-- Site partials merged with local moments per batch.
WITH v AS (SELECT DISTINCT ON (value_id) * FROM sample_values),
mom AS (
    SELECT batch_id, count(value)::BIGINT AS n,
           coalesce(sum(value::HUGEINT), 0)::DOUBLE AS sum_x,
           coalesce(sum(value::HUGEINT * value::HUGEINT), 0)::DOUBLE AS sum_xx
    FROM v GROUP BY batch_id
),
parts AS (
    SELECT DISTINCT * FROM moment_partials
    WHERE batch_id IS NOT NULL AND n IS NOT NULL AND sum_x IS NOT NULL AND sum_xx IS NOT NULL
),
merged AS (
    SELECT batch_id, sum(n)::BIGINT AS n,
           sum(sum_x::DECIMAL(38, 6))::DOUBLE AS sum_x, sum(sum_xx::DECIMAL(38, 6))::DOUBLE AS sum_xx
    FROM (SELECT batch_id, n, sum_x, sum_xx FROM parts UNION ALL SELECT batch_id, n, sum_x, sum_xx FROM mom)
    GROUP BY batch_id
)
SELECT * FROM merged
