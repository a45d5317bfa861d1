WITH puts AS (
    SELECT DISTINCT change_id, etlinserttime, received_at::DATE + 1 AS run FROM score_changes WHERE change_type = 'put'
)
SELECT lookback_days,
       count(*) FILTER (etlinserttime >= window_begin AND etlinserttime < window_end) AS n_caught,
       count(*) FILTER (etlinserttime < window_begin) AS n_too_old,
       count(*) FILTER (etlinserttime >= window_end) AS n_too_new,
       count(change_id) - count(etlinserttime) AS n_unstamped
FROM (
    SELECT *, strftime(run - lookback_days, '%Y-%m-%d 00:00:00.000') AS window_begin,
           strftime(run, '%Y-%m-%d 00:00:00.000') AS window_end
    FROM (SELECT range::INTEGER AS lookback_days FROM range(1, 15)) LEFT JOIN puts ON true
)
GROUP BY lookback_days
