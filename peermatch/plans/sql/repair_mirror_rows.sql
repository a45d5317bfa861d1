WITH sound AS (
    SELECT *, concat_ws('_', salt, tenant_id, test_id, similar_user_id, user_id) AS mirror_key
    FROM ($typed_result_rows) JOIN stored_pairs USING (row_key)
    WHERE status = 'ok'
)
SELECT own.mirror_key AS row_key, if(mirror.row_key IS NULL, 'missing', 'different') AS fault,
       own.similarity_text, own.written_at
FROM sound own LEFT JOIN sound mirror ON mirror.row_key = own.mirror_key
WHERE mirror.row_key IS NULL
   OR own.similarity != mirror.similarity AND own.written_at > mirror.written_at
   OR own.similarity > mirror.similarity AND own.written_at = mirror.written_at
