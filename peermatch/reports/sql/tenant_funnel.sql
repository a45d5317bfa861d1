WITH attempts AS ($wide_attempts), qualified AS ($high_scorers), pairs AS ($matching_pairs)
SELECT tenantid AS tenant_id, count(*) AS n_rows,
       count(*) FILTER (row_key IN (SELECT row_key FROM attempts)) AS n_valid,
       count(*) FILTER (row_key IN (SELECT row_key FROM ($scaled_attempts) WHERE min_dims >= 10)) AS n_past_gate,
       count(*) FILTER (row_key IN (SELECT row_key FROM qualified)) AS n_qualified,
       count(*) FILTER (row_key IN (SELECT unnest([row_key_a, row_key_b]) FROM pairs)) AS n_matched,
       (SELECT 2 * count(DISTINCT (test_id, user_a, user_b)) FROM pairs WHERE pairs.tenant_id = scores.tenantid)
           AS n_result_rows
FROM assessment_scores scores
WHERE tenantid IS NOT NULL
GROUP BY tenantid
