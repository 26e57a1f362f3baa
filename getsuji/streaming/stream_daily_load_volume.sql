-- uses: distinct_observations
SELECT to_timestamp(floor((epoch(loaded_at) - 17 * 3600) / 86400) * 86400 + 17 * 3600) AS window_start,
    count(*) AS row_count, count(DISTINCT load_id) AS load_count, count(DISTINCT area_code) AS area_count,
    count(*) FILTER (period_label LIKE '%p') AS provisional_rows, count(*) - count(value) AS null_value_rows
FROM distinct_observations
GROUP BY 1
