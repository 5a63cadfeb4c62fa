-- Count, sum and sum of squares per batch, each value_id once.
WITH v AS (SELECT DISTINCT ON (value_id) * FROM sample_values),
mom AS (
    SELECT batch_id, count(value)::BIGINT AS n,
           coalesce(sum(value::HUGEINT), 0)::DOUBLE AS sum_x,
           coalesce(sum(value::HUGEINT * value::HUGEINT), 0)::DOUBLE AS sum_xx
    FROM v GROUP BY batch_id
)
SELECT * FROM mom
