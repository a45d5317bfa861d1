SELECT row_key, similarity_text, written_at FROM stored_pairs ANTI JOIN pair_deletes USING (row_key)
