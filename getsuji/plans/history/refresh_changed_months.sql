-- uses: statements
SELECT month, count(now) FILTER (before IS NULL) AS added, count(before) FILTER (now IS NULL) AS removed,
    count(*) FILTER (now <> before) AS revised, count(now) AS fact_count
FROM (
    SELECT month, last(value ORDER BY row_id) AS now,
        last(value ORDER BY row_id) FILTER (loaded_at < TIMESTAMPTZ '2023-04-01 00:00:00+00') AS before
    FROM statements
    GROUP BY tab_code, area_code, middle_category, month
)
GROUP BY month
HAVING added + removed + revised > 0
