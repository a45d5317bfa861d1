-- The text attempts in `texts` with clean ids and scores, and a reason if they are invalid.
SELECT *, tenantid AS tenant_id, coalesce(testid, 'null') AS test_id, $padded_user AS user_id,
       len(scores)::INTEGER AS n_dims,
       list_reduce(list_prepend(0.0::DOUBLE, scores), lambda total, score: total + score)
           / nullif(len(scores), 0) AS mean_score,
       list_position(list_transform(scores, lambda score: score IS NULL), true) AS first_bad,
       CASE WHEN tenantid IS NULL THEN 'no_tenant'
            WHEN $tenant_salt IS NULL THEN 'bad_tenant'
            WHEN userid IS NULL THEN 'no_user'
            WHEN list_count(scores) < len(scores) THEN 'bad_score' END AS reason
FROM (SELECT *, list_transform(score_texts, lambda text: $score_number) AS scores FROM texts)
