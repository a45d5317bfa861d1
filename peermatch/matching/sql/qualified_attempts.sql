SELECT row_key, tenant_id, test_id, user_id, n_dims, mean_score, is_percent FROM ($wide_qualified)
