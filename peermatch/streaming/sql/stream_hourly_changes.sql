SELECT tenantid, date_trunc('hour', changed_at) AS hour_start, count(*) AS n_puts,
       count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS n_late, max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM score_changes WHERE change_type = 'put' AND tenantid IS NOT NULL)
GROUP BY ALL
