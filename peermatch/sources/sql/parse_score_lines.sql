WITH pieces AS (
    SELECT DISTINCT line_id, string_split(group_key, '_') AS parts, string_split(rtrim(payload, ','), ',') AS fields
    FROM score_lines
), named AS (
    SELECT line_id, parts, parts[1] AS tenantid, fields[1] AS userid,
           list_transform(fields[2:], lambda text: $score_number) AS numbers
    FROM pieces
), judged AS (
    SELECT *,
           CASE WHEN parts IS NULL OR len(parts) < 3 OR parts[-1] != '' OR $tenant_salt IS NULL THEN 'bad_key'
                WHEN coalesce(userid, '') = '' THEN 'no_user'
                WHEN list_count(numbers) < len(numbers) THEN 'bad_score'
                ELSE 'ok' END AS status
    FROM named
)
SELECT line_id, status, tenantid AS tenant_id, array_to_string(parts[2:-2], '_') AS test_id,
       $padded_user AS user_id, numbers AS scores
FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM judged WHERE status != 'ok'
