-- Every key that a fresh run writes or that is stored, with what each side holds.
SELECT row_key, fresh, similarity_text, $percent_number AS stored, written_at IS NOT NULL AS was_stored
FROM (SELECT row_key, max(similarity) AS fresh FROM ($publish_similar_people) GROUP BY row_key)
FULL JOIN stored_pairs USING (row_key)
