WITH qualified AS (
    SELECT * REPLACE (list_transform(scores, lambda score: if(is_percent, score / 10, score)) AS scores)
    FROM ($wide_qualified)
)
SELECT tenant_id, test_id, user_id, is_percent, count(similarity) AS n_similar, max(similarity) AS best_similarity
FROM (SELECT DISTINCT tenant_id, test_id, user_id, is_percent FROM qualified)
LEFT JOIN ($result_rows) USING (tenant_id, test_id, user_id)
GROUP BY ALL
