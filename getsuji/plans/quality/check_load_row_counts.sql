SELECT load_id, feed, announced_rows, count(row_id) AS stored_rows, count(DISTINCT row_id) AS distinct_rows,
    CASE WHEN feed IS NULL THEN 'not_logged'
        WHEN stored_rows = 0 THEN 'no_rows'
        WHEN stored_rows > distinct_rows THEN 'stored_twice'
        WHEN announced_rows IS NULL THEN 'unannounced'
        WHEN announced_rows <> distinct_rows THEN 'count_differs'
        ELSE 'ok' END AS status
FROM (SELECT * FROM load_log FULL JOIN observations USING (load_id))
GROUP BY 1, 2, 3
