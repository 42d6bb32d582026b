WITH amounts AS (
    SELECT claim_status, line_of_business, place_of_service, bill_type,
        unnest(['service_paid_amount', 'allowed_amount', 'submitted_amount']) AS check_column,
        unnest([paid, allowed, submitted]) AS amount
    FROM lines
),
trials AS (
    SELECT *, unnest(['< 0', '> 0', '= 0', '!= 0']) AS check_condition,
        unnest([amount < 0, amount > 0, amount = 0, amount != 0]) AS holds
    FROM amounts
    WHERE amount IS NOT NULL
),
common AS (SELECT check_column, check_condition FROM trials GROUP BY ALL HAVING 20 * count(*) FILTER (holds) > count(*))
SELECT match_column, match_value, check_column, check_condition, count(*) AS match_count,
    count(*) FILTER (holds) AS error_count
FROM (UNPIVOT trials ON claim_status, line_of_business, place_of_service, bill_type
    INTO NAME match_column VALUE match_value)
JOIN common USING (check_column, check_condition)
GROUP BY ALL
HAVING match_count >= 100 AND 20 * error_count <= match_count
