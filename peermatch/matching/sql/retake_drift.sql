WITH sittings AS (
    SELECT *, (row_number() OVER person)::INTEGER AS attempt_no, lag(row_key) OVER person AS previous_row_key,
           lag(map(dimensions, scores)) OVER person AS earlier
    FROM ($wide_attempts)
    WINDOW person AS (PARTITION BY tenant_id, test_id, user_id ORDER BY etlinserttime NULLS FIRST, row_key)
)
SELECT row_key, previous_row_key, tenant_id, test_id, user_id, attempt_no,
       list_count(gaps)::INTEGER AS n_shared, list_max(gaps) AS max_diff,
       1 / (1 + 0.02::DOUBLE * sqrt(list_sum(list_transform(gaps, lambda gap: gap * gap)))) * 100 AS similarity
FROM (SELECT *, list_transform(scores, lambda score, i: abs(score - earlier[dimensions[i]])) AS gaps FROM sittings)
WHERE attempt_no > 1
