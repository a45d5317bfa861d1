WITH tests AS (
    SELECT tenant_id, test_id, sum(n)::BIGINT AS n_attempts, count(*) AS n_layouts,
           count(DISTINCT len(dimensions)) AS n_lengths, (sum(n) - max(n))::BIGINT AS n_off_layout,
           list_sort(list_distinct(flatten(list(dimensions)))) AS in_some,
           list_reduce(list(dimensions), lambda one, other: list_intersect(one, other)) AS in_all
    FROM (SELECT tenant_id, test_id, dimensions, count(*) AS n FROM ($wide_attempts) GROUP BY ALL)
    GROUP BY tenant_id, test_id
)
SELECT * EXCLUDE (in_some, in_all),
       list_filter(in_some, lambda name: NOT list_contains(in_all, name)) AS unshared_dimensions
FROM tests
WHERE n_layouts > 1
