SELECT request_id, count(similarity) AS n_answers,
       coalesce(list(similar_user_id ORDER BY similarity DESC, similar_user_id) FILTER (similarity IS NOT NULL), [])
           AS similar_user_ids,
       max(similarity) AS best_similarity
FROM (SELECT DISTINCT request_id FROM lookup_requests) LEFT JOIN ($similar_to_lookup) USING (request_id)
GROUP BY request_id
