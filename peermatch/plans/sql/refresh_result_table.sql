SELECT row_key, coalesce(fresh, stored) AS similarity,
       CASE WHEN fresh IS NULL THEN 'kept' WHEN was_stored THEN 'overwritten' ELSE 'inserted' END AS origin
FROM ($fresh_beside_stored)
