SELECT qualifier, count(DISTINCT row_key) AS n_rows, count(*) AS n_cells,
       min(version_ms) AS first_version_ms, max(version_ms) AS last_version_ms
FROM (SELECT row_key, unnest(cells, recursive := true) FROM raw_score_rows) ANTI JOIN dimension_list USING (qualifier)
WHERE col_family = '0' AND starts_with(qualifier, 'D_')
GROUP BY qualifier
