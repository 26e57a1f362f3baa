-- Reads `raw_rows`, which each query binds to its own input.
SELECT * EXCLUDE (bare, spaced), replace(spaced, '月', '-01') AS date
FROM (
    SELECT *, if(ends_with(period_label, 'p'), replace(period_label, '  p', ''), period_label) AS bare,
        replace(bare, '年',
            if(regexp_matches(bare, '年.月$'), '-0', if(regexp_matches(bare, '年..月$'), '-', '年'))) AS spaced
    FROM raw_rows
    WHERE regexp_matches(period_label, '年..?月')
)
