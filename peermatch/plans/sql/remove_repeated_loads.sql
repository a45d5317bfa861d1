SELECT row_key, first_value(row_key) OVER (copies ORDER BY etlinserttime NULLS LAST, row_key) AS kept_row_key,
       count(*) OVER copies AS n_copies
FROM ($wide_attempts)
WINDOW copies AS (PARTITION BY tenant_id, test_id, user_id, dimensions, scores)
QUALIFY row_key != kept_row_key
