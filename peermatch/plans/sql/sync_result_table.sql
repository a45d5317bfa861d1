SELECT row_key,
       CASE WHEN NOT was_stored THEN 'insert'
            WHEN fresh IS NULL THEN 'delete'
            WHEN stored IS NULL OR abs(stored - fresh) > 1e-9 THEN 'update' END AS action,
       similarity_text AS old_text, fresh AS new_similarity
FROM ($fresh_beside_stored)
WHERE action IS NOT NULL
