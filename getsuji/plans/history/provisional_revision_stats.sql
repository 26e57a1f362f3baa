-- uses: statements
SELECT tab_code, middle_category, count(*) AS pairs, avg((settled - early) / early) AS mean_revision,
    median(abs(settled - early) / early) AS median_abs_revision,
    count(*) FILTER (settled > early) / count(*) AS upward_share
FROM (
    SELECT tab_code, middle_category, first(value ORDER BY row_id) FILTER (provisional) AS early,
        first(value ORDER BY row_id) FILTER (NOT provisional) AS settled
    FROM statements
    GROUP BY tab_code, area_code, middle_category, month
)
WHERE early > 0 AND settled > 0
GROUP BY 1, 2
