SELECT row_key, $key_salt AS salt, coalesce(fresh, stored) AS similarity
FROM ($fresh_beside_stored) ANTI JOIN pair_deletes USING (row_key)
WHERE salt IS NOT NULL
