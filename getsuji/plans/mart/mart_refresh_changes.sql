-- uses: eventful_runs as runs, marts_of_runs
SELECT * EXCLUDE (copies_before, copies_after), if(copies_after > copies_before, 'added', 'removed') AS change,
    copies_before, copies_after
FROM (
    SELECT run_date, mart.* EXCLUDE (run, later),
        count(*) FILTER (later = 1) AS copies_before, count(*) FILTER (later = 0) AS copies_after
    FROM (SELECT *, unnest([0, 1]) AS later FROM marts_of_runs) AS mart JOIN runs ON runs.run = mart.run + later
    GROUP BY ALL
)
WHERE copies_before <> copies_after
