SELECT tenant_id, test_id, user_id, similar_user_id, similarity FROM ($publish_similar_people)
