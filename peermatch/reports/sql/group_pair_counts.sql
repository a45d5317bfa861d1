WITH qualified AS ($wide_qualified)
SELECT *, coalesce(compared_pairs / nullif(sum(compared_pairs) OVER (), 0), 0)::DOUBLE AS work_share
FROM (
    SELECT tenant_id, test_id, count(DISTINCT a.row_key) AS n_attempts, count(DISTINCT a.user_id) AS n_people,
           count(*) FILTER (a.user_id = b.user_id AND a.row_key < b.row_key) AS same_person_pairs,
           count(*) FILTER (a.user_id < b.user_id) AS compared_pairs
    FROM qualified a JOIN qualified b USING (tenant_id, test_id)
    GROUP BY ALL
    HAVING n_attempts > 1
)
