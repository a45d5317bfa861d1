SELECT row_key, tenant_id, test_id, user_id, dimensions, scores, n_dims, mean_score FROM ($wide_attempts)
