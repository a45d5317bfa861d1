-- Every night is recomputed in full, as tests of its own: the night is put in front of the test id.
WITH nights AS (
    SELECT DISTINCT date_trunc('day', received_at) + INTERVAL 1 DAY AS night FROM score_changes
), texts AS (
    SELECT * REPLACE (strftime(night, '%Y-%m-%d') || coalesce(testid, 'null') AS testid)
    FROM (SELECT * FROM ($wide_texts) UNION ALL BY NAME SELECT * FROM ($feed_texts))
    JOIN nights ON coalesce(received_at < night, true)
    QUALIFY row_number() OVER (PARTITION BY night, row_key ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
        AND change_type IS DISTINCT FROM 'delete'
), attempts AS (
    SELECT * FROM ($judged_attempts) WHERE reason IS NULL
    QUALIFY bool_or(
        etlinserttime >= strftime(night - INTERVAL 7 DAY, '%Y-%m-%d 00:00:00.000')
        AND etlinserttime < strftime(night, '%Y-%m-%d 00:00:00.000')
    ) OVER (PARTITION BY tenant_id, test_id)
), qualified AS ($high_scorers), writes AS (
    SELECT concat_ws('_', salt, tenant_id, test_id[11:], user_id, similar_user_id) AS row_key, similarity,
           test_id[:10]::TIMESTAMP AS last_run_at
    FROM ($result_rows)
    UNION ALL
    SELECT row_key, similarity, NULL FROM ($publish_similar_people)
)
FROM writes
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY last_run_at DESC NULLS LAST, similarity DESC) = 1
