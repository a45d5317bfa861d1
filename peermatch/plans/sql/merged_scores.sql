-- The score table after its change feed, with the change that last wrote each row.
SELECT *
FROM (SELECT * FROM ($wide_texts) UNION ALL BY NAME SELECT * FROM ($feed_texts))
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    AND change_type IS DISTINCT FROM 'delete'
