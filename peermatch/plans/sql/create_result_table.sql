SELECT salt, count(row_key) AS n_rows, min(row_key) AS first_key, max(row_key) AS last_key
FROM (SELECT printf('%03d', range) AS salt FROM range(256))
LEFT JOIN (SELECT $key_salt AS salt, row_key FROM stored_pairs) USING (salt)
GROUP BY salt
