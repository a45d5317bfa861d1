SELECT DISTINCT put_id, row_key, similarity_text,
       CASE WHEN coalesce(row_key, '') = '' THEN 'no_key'
            WHEN $key_salt IS NULL THEN 'bad_salt'
            WHEN coalesce(similarity_text, '') = '' THEN 'no_value'
            WHEN $percent_number IS NULL THEN 'bad_value' END AS reason
FROM pair_puts
WHERE reason IS NOT NULL
