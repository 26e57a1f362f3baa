-- uses: served_runs as runs, marts_of_runs
SELECT run AS refresh_no, date, large_category, count(*) AS row_count, sum(value) AS value_sum
FROM marts_of_runs
GROUP BY 1, 2, 3
