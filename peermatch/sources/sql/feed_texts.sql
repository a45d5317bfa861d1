-- The distinct puts and deletes of the change feed as text attempts.
WITH changes AS (
    SELECT DISTINCT * FROM score_changes WHERE change_type IN ('put', 'delete')
), last_cells AS (
    SELECT change_id, cell.qualifier AS qualifier, arg_max(cell.cell_text, place) AS text
    FROM (SELECT change_id, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM changes)
    WHERE starts_with(cell.qualifier, 'D_') AND cell.cell_text IS NOT NULL
    GROUP BY ALL
)
SELECT changes.* EXCLUDE (cells), coalesce(dimensions, []) AS dimensions, coalesce(score_texts, []) AS score_texts
FROM changes
LEFT JOIN (
    SELECT change_id, list(qualifier ORDER BY qualifier) AS dimensions, list(text ORDER BY qualifier) AS score_texts
    FROM last_cells
    GROUP BY change_id
) USING (change_id)
