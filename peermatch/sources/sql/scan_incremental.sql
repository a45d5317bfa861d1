SELECT row_key, tenantid, testid, userid, etlinserttime, len(dimensions)::INTEGER AS n_cells
FROM ($wide_texts)
WHERE etlinserttime >= '2024-06-21 00:00:00.000' AND etlinserttime < '2024-06-28 12:00:00.000'
