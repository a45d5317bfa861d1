SELECT qualifier, dim_family, count(text) AS n_filled, count(text) - count(score) AS n_unreadable,
       count(*) FILTER (score < 0 OR score > 100) AS n_out_of_range, count(DISTINCT tenantid) AS n_tenants
FROM (SELECT upper(column_name) AS qualifier FROM (DESCRIBE assessment_scores) WHERE starts_with(column_name, 'd_'))
LEFT JOIN dimension_list USING (qualifier)
LEFT JOIN (
    SELECT qualifier, tenantid, text, $score_number AS score FROM ($wide_cells) JOIN assessment_scores USING (row_key)
) USING (qualifier)
GROUP BY ALL
