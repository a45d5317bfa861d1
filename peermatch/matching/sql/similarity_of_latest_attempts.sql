WITH attempts AS (
    SELECT * FROM ($wide_attempts)
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, test_id, user_id ORDER BY etlinserttime DESC NULLS LAST, row_key DESC
    ) = 1
), qualified AS ($high_scorers)
SELECT tenant_id, test_id, user_a, user_b, row_key_a, row_key_b, similarity FROM ($matching_pairs)
