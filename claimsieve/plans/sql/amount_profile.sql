WITH amounts AS (
    SELECT health_plan, unnest(['service_paid_amount', 'allowed_amount', 'submitted_amount']) AS column_name,
        unnest([paid, allowed, submitted]) AS amount
    FROM lines
)
SELECT health_plan, column_name, count(amount) AS value_count,
    count(*) FILTER (amount = 0) AS zero_count, count(*) FILTER (amount < 0) AS negative_count,
    min(amount) AS min_amount, max(amount) AS max_amount,
    (list(amount ORDER BY amount NULLS LAST))[(count(amount) + 1) // 2] AS median_amount,
    sum(amount) AS sum_amount, sum(amount)::DOUBLE / count(amount) AS mean_amount
FROM amounts
GROUP BY health_plan, column_name
