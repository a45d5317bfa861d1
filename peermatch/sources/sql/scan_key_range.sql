SELECT row_key, tenantid, testid, userid, d_ec_sd
FROM assessment_scores
WHERE row_key >= '4' AND row_key < 'c'
  AND etlinserttime >= '2024-04-01 00:00:00.000'
  AND coalesce(tenantid, testid, userid, d_ec_sd) IS NOT NULL
