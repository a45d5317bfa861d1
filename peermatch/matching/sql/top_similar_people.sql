WITH chosen AS (
    SELECT tenant_id, test_id, user_id, similar_user_id, similarity,
           row_number() OVER (
               PARTITION BY tenant_id, test_id, user_id ORDER BY round(similarity, 9) DESC, similar_user_id
           )::INTEGER AS place
    FROM ($publish_similar_people)
    QUALIFY place <= 5
)
SELECT own.*, other.place IS NOT NULL AS is_mutual
FROM chosen own
LEFT JOIN chosen other ON other.tenant_id = own.tenant_id AND other.test_id = own.test_id
                      AND other.user_id = own.similar_user_id AND other.similar_user_id = own.user_id
