SELECT tenant_id, test_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_people, sum(similarity) AS similarity_sum
FROM ($publish_similar_people)
GROUP BY ALL
