WITH winners AS (
    SELECT row_key, cell.qualifier AS qualifier, try(decode(cell.cell_bytes)) AS text
    FROM (SELECT row_key, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM raw_score_rows)
    WHERE cell.col_family = '0' AND cell.cell_bytes IS NOT NULL
      AND (starts_with(cell.qualifier, 'D_') OR cell.qualifier IN ('TENANTID', 'TESTID', 'USERID', 'ETLINSERTTIME'))
    QUALIFY row_number() OVER (PARTITION BY row_key, cell.qualifier ORDER BY cell.version_ms DESC NULLS LAST, place) = 1
)
SELECT row_key,
       min(text) FILTER (qualifier = 'TENANTID') AS tenantid,
       min(text) FILTER (qualifier = 'TESTID') AS testid,
       min(text) FILTER (qualifier = 'USERID') AS userid,
       min(text) FILTER (qualifier = 'ETLINSERTTIME') AS etlinserttime,
       coalesce(list(qualifier ORDER BY qualifier) FILTER (starts_with(qualifier, 'D_')), []) AS dimensions,
       coalesce(list(text ORDER BY qualifier) FILTER (starts_with(qualifier, 'D_')), []) AS score_texts
FROM raw_score_rows LEFT JOIN winners USING (row_key)
GROUP BY row_key
HAVING count(text) = count(qualifier)
