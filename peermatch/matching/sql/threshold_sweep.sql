WITH attempts AS ($wide_attempts),
     qualified AS (SELECT * FROM ($scaled_attempts) WHERE mean_score >= if(is_percent, 70, 7)),
     pairs AS (
         SELECT pair.* EXCLUDE (gaps), a.min_dims
         FROM ($measured_pairs) pair JOIN qualified a ON a.row_key = row_key_a
         WHERE max_diff <= (SELECT max(max_diff) FROM threshold_settings)
     )
SELECT setting_id, count(user_a) AS n_attempt_pairs,
       count(DISTINCT (tenant_id, test_id, user_a, user_b)) FILTER (user_a IS NOT NULL) AS n_person_pairs,
       count(DISTINCT (tenant_id, test_id)) FILTER (user_a IS NOT NULL) AS n_groups
FROM threshold_settings setting
LEFT JOIN pairs ON pairs.max_diff <= setting.max_diff
               AND pairs.similarity > setting.min_similarity
               AND pairs.min_dims >= setting.min_dims
GROUP BY setting_id
