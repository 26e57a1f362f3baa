SELECT feed, min(started_at) AS first_started_at, max(started_at) AS last_started_at, count(*) AS load_count,
    count(*) FILTER (write_mode = 'truncate') AS truncating_loads, sum(announced_rows)::BIGINT AS announced_total
FROM (
    SELECT *, count(*) FILTER (pause > 45 * 86400000000) OVER (PARTITION BY feed ORDER BY started_at) AS spell
    FROM (
        SELECT *, epoch_us(started_at) - lag(epoch_us(started_at)) OVER (PARTITION BY feed ORDER BY started_at) AS pause
        FROM load_log
    )
)
GROUP BY feed, spell
