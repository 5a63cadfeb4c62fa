-- Population variance of each batch's values.
WITH v AS (SELECT DISTINCT ON (value_id) * FROM sample_values)
SELECT batch_id, count(value)::BIGINT AS n, var_pop(value::DOUBLE) AS variance FROM v GROUP BY batch_id
