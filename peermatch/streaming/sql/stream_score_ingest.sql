SELECT row_key, tenantid, testid, userid, etlinserttime, len(dimensions)::INTEGER AS n_cells, change_id, changed_at
FROM ($merged_scores)
