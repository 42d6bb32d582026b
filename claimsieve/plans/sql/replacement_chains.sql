WITH RECURSIVE claims AS (
    SELECT health_plan, claim_number, min(replaces_claim_number) AS parent_claim
    FROM claim_lines
    WHERE claim_number IS NOT NULL
    GROUP BY ALL
),
-- Walks down from the ends of chains, so claims in or above a loop are never reached.
rooted AS (
    SELECT c.health_plan, c.claim_number,
        CASE WHEN p.claim_number IS NULL THEN 'broken' ELSE 'complete' END AS chain_state,
        c.parent_claim AS root_claim, 1 AS chain_depth
    FROM claims c
    LEFT JOIN claims p ON p.health_plan = c.health_plan AND p.claim_number = c.parent_claim
    WHERE c.parent_claim IS NOT NULL AND p.parent_claim IS NULL
    UNION ALL
    SELECT c.health_plan, c.claim_number, chain_state, root_claim, chain_depth + 1
    FROM rooted r
    JOIN claims c ON c.health_plan = r.health_plan AND c.parent_claim = r.claim_number
)
SELECT health_plan, claim_number, parent_claim, coalesce(chain_state, 'loop') AS chain_state, root_claim, chain_depth
FROM claims
LEFT JOIN rooted USING (health_plan, claim_number)
WHERE parent_claim IS NOT NULL
