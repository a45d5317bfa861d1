SELECT *, (sum(n_pairs) OVER (PARTITION BY is_percent ORDER BY band DESC))::BIGINT AS n_at_or_above
FROM (
    SELECT is_percent, floor(round(similarity, 9))::INTEGER AS band, count(*) AS n_pairs,
           count(DISTINCT (a.tenant_id, a.test_id)) AS n_groups
    FROM ($close_attempt_pairs) JOIN ($wide_qualified) a ON a.row_key = row_key_a
    GROUP BY ALL
)
