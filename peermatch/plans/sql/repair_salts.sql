SELECT row_key, if(len(parts) = 5, 'wrong', 'missing') AS fault,
       $tenant_salt || '_' || array_to_string(parts[-4:], '_') AS right_key, similarity_text, written_at
FROM (SELECT *, string_split(row_key, '_') AS parts, parts[-4] AS tenantid FROM stored_pairs)
WHERE (len(parts) = 5 OR len(parts) = 4 AND $key_salt IS NULL) AND right_key != row_key
