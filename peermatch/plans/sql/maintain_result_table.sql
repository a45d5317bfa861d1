WITH first_run AS (
    WITH attempts AS (SELECT * FROM ($wide_attempts) WHERE coalesce(etlinserttime, '') < '2024-06-21 00:00:00.000'),
         qualified AS ($high_scorers)
    SELECT row_key, similarity, TIMESTAMP '2024-06-21' AS written_at FROM ($result_rows)
), writes AS (
    FROM first_run
    UNION ALL BY NAME
    SELECT row_key, similarity, TIMESTAMP '2024-06-28 12:00:00.750' AS written_at FROM ($incremental_similarity_run)
    UNION ALL BY NAME
    SELECT row_key, $percent_number AS similarity, put_at AS written_at, put_id
    FROM pair_puts ANTI JOIN ($failed_put_report) USING (put_id)
), remaining AS (
    FROM writes ANTI JOIN pair_deletes USING (row_key)
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY written_at DESC, put_id DESC NULLS LAST, similarity DESC) = 1
), requests AS (
    SELECT DISTINCT request_id,
           $tenant_salt || '_' || tenantid || '_' || coalesce(testid, 'null') || '_' || $padded_user || '_' AS prefix
    FROM lookup_requests
)
SELECT row_key, similarity, written_at, count(request_id) AS n_lookups
FROM remaining LEFT JOIN requests ON left(row_key, 10) = left(prefix, 10) AND starts_with(row_key, prefix)
GROUP BY ALL
