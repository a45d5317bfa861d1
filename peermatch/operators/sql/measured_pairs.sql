-- Every two rows of `qualified` from one test and two people, compared by position.
SELECT *, list_max(gaps) AS max_diff, sqrt(list_sum(list_transform(gaps, lambda gap: gap * gap))) AS distance,
       1 / (1 + 0.02::DOUBLE * distance) * 100 AS similarity
FROM (
    SELECT tenant_id, test_id, a.user_id AS user_a, b.user_id AS user_b, a.row_key AS row_key_a, b.row_key AS row_key_b,
           list_transform(a.scores, lambda score, i: abs(score - coalesce(b.scores[i], 0))) AS gaps
    FROM qualified a JOIN qualified b USING (tenant_id, test_id)
    WHERE a.user_id < b.user_id
)
