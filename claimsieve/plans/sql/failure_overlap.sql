WITH per_test AS (SELECT health_plan, test_name, count(*) AS failing FROM failures GROUP BY ALL),
pairs AS (
    SELECT health_plan, test_a, test_b, count(*) AS lines_both
    FROM judged_lines, unnest(failed_tests) AS a (test_a), unnest(failed_tests) AS b (test_b)
    WHERE test_a < test_b
    GROUP BY ALL
)
SELECT p.health_plan, test_a, test_b, a.failing AS lines_a, b.failing AS lines_b, lines_both,
    lines_both / (lines_a + lines_b - lines_both) AS overlap
FROM pairs p
JOIN per_test a ON a.health_plan = p.health_plan AND a.test_name = test_a
JOIN per_test b ON b.health_plan = p.health_plan AND b.test_name = test_b
