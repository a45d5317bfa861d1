SELECT *
FROM ($upsert_by_key) newest
WHERE NOT EXISTS (FROM pair_deletes WHERE pair_deletes.row_key = newest.row_key AND deleted_at >= written_at)
