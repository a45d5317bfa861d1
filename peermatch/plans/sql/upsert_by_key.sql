SELECT row_key, similarity_text, written_at
FROM (
    SELECT * FROM stored_pairs
    UNION ALL BY NAME
    SELECT * RENAME (put_at AS written_at) FROM pair_puts WHERE put_id NOT IN (SELECT put_id FROM ($failed_put_report))
)
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY written_at DESC, put_id DESC NULLS LAST) = 1
