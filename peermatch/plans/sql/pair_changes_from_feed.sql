WITH old_pairs AS (
    WITH qualified AS ($wide_qualified)
    SELECT * RENAME (similarity AS old_similarity) FROM ($best_pairs)
), new_pairs AS (
    WITH texts AS ($merged_scores),
         attempts AS (SELECT * FROM ($judged_attempts) WHERE reason IS NULL),
         qualified AS ($high_scorers)
    SELECT * RENAME (similarity AS new_similarity) FROM ($best_pairs)
)
SELECT tenant_id, test_id, user_a, user_b,
       CASE WHEN old_similarity IS NULL THEN 'insert'
            WHEN new_similarity IS NULL THEN 'delete'
            WHEN abs(new_similarity - old_similarity) > 1e-9 THEN 'update' END AS action,
       old_similarity, new_similarity
FROM old_pairs FULL JOIN new_pairs USING (tenant_id, test_id, user_a, user_b)
WHERE action IS NOT NULL
