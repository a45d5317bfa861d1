WITH known AS ($wide_qualified),
     texts AS (SELECT * FROM ($feed_texts) WHERE change_type = 'put'),
     meetings AS (
         SELECT change_id, tenant_id, test_id, arrival.user_id, known.user_id AS similar_user_id,
                if(arrival.user_id < known.user_id, arrival.scores, known.scores) AS a,
                if(arrival.user_id < known.user_id, known.scores, arrival.scores) AS b
         FROM ($judged_attempts) arrival JOIN known USING (tenant_id, test_id)
         WHERE arrival.reason IS NULL AND arrival.n_dims >= 10 AND arrival.mean_score >= if(is_percent, 70, 7)
           AND arrival.user_id != known.user_id AND arrival.row_key != known.row_key
     ),
     measured AS (
         SELECT *, 1 / (1 + 0.02::DOUBLE * sqrt(list_dot_product(gaps, gaps))) * 100 AS similarity
         FROM (SELECT *, list_transform(a, lambda score, i: abs(score - coalesce(b[i], 0))) AS gaps FROM meetings)
     )
SELECT change_id, tenant_id, test_id, user_id, similar_user_id, max(similarity) AS similarity
FROM measured
WHERE list_max(gaps) <= 2 AND similarity > 80
GROUP BY ALL
