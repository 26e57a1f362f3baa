-- uses: labelled
SELECT tab_code, area_code, count(*) AS month_count, median(days)::DOUBLE AS median_lag, max(days)::INTEGER AS max_lag,
    max(month) AS newest_month,
    date_diff('month', max(month), (SELECT max(month) FROM labelled))::INTEGER AS months_behind
FROM (
    SELECT tab_code, area_code, month,
        (make_timestamp(epoch_us(min(loaded_at))) + INTERVAL 9 HOUR)::DATE - last_day(month) AS days
    FROM labelled
    WHERE month IS NOT NULL
    GROUP BY 1, 2, 3
)
GROUP BY 1, 2
