WITH RECURSIVE links AS (
    SELECT tenant_id, test_id, user_id, similar_user_id FROM ($publish_similar_people)
), reached AS (
    SELECT tenant_id, test_id, user_id, user_id AS origin FROM links GROUP BY ALL HAVING user_id < min(similar_user_id)
    UNION
    SELECT tenant_id, test_id, similar_user_id, origin FROM reached JOIN links USING (tenant_id, test_id, user_id)
)
SELECT tenant_id, test_id, user_id, cluster_id,
       count(*) OVER (PARTITION BY tenant_id, test_id, cluster_id) AS cluster_size, n_similar
FROM (SELECT tenant_id, test_id, user_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)
JOIN (SELECT tenant_id, test_id, user_id, count(*) AS n_similar FROM links GROUP BY ALL)
USING (tenant_id, test_id, user_id)
