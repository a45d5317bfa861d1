WITH listed AS (
    SELECT list(qualifier) || ['TENANTID', 'TESTID', 'USERID', 'ETLINSERTTIME'] AS names FROM dimension_list
), narrow_rows AS (
    SELECT row_key, list_filter(cells, lambda cell: list_contains(names, cell.qualifier)) AS cells
    FROM raw_score_rows, listed
), texts AS (
    WITH raw_score_rows AS (FROM narrow_rows) SELECT * FROM ($decode_raw_rows)
), attempts AS (
    SELECT * FROM ($judged_attempts) WHERE reason IS NULL
), qualified AS ($high_scorers)
SELECT * EXCLUDE (salt)
FROM ($result_rows)
SEMI JOIN (
    FROM attempts WHERE etlinserttime >= '2024-06-21 00:00:00.000' AND etlinserttime < '2024-06-28 12:00:00.000'
) USING (tenant_id, test_id)
