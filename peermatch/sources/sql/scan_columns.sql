SELECT row_key, d_ec_1, d_ec_sd, d_competency_1
FROM assessment_scores
WHERE coalesce(d_ec_1, d_ec_sd, d_competency_1) IS NOT NULL
