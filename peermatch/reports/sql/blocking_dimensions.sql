WITH qualified AS ($wide_qualified)
SELECT is_percent, dimensions[list_position(gaps, max_diff)] AS qualifier, count(*) AS n_pairs,
       count(DISTINCT (a.tenant_id, a.test_id)) AS n_groups, avg(max_diff) AS mean_diff
FROM ($measured_pairs) JOIN qualified a ON a.row_key = row_key_a
WHERE len(list_filter(gaps, lambda gap: gap > 2)) = 1
GROUP BY ALL
