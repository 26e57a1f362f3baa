-- uses: facts
SELECT tab_code, area_code, month, coalesce(category, 'all') AS category, fact_count, total,
    total / nullif(max(total) FILTER (category IS NULL) OVER (PARTITION BY tab_code, area_code, month), 0) AS share
FROM (
    SELECT tab_code, area_code, month, category, count(*) AS fact_count, sum(value) AS total
    FROM facts
    GROUP BY tab_code, area_code, month, ROLLUP (category)
)
