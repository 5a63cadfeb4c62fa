-- Population variance per batch from exact moments and by the stable built-in.
WITH v AS (SELECT DISTINCT ON (value_id) * FROM sample_values),
a AS (SELECT batch_id, count(value)::BIGINT AS n, sum(value::HUGEINT)::DOUBLE AS sx,
             sum(value::HUGEINT * value::HUGEINT)::DOUBLE AS sxx, var_pop(value::DOUBLE) AS builtin_variance
      FROM v GROUP BY batch_id)
SELECT batch_id, n,
       CASE WHEN n > 0 THEN sxx / n::DOUBLE - (sx / n::DOUBLE) * (sx / n::DOUBLE) END AS moment_variance,
       builtin_variance
FROM a
