-- uses: width_forms
SELECT period_label, kind, ends_with(folded, 'p') AS provisional,
    make_date(y, CASE kind WHEN 'unknown' THEN NULL WHEN 'year' THEN 1 WHEN 'fiscal_year' THEN 4 ELSE m END, 1)
        AS first_day,
    (first_day + to_months(CASE kind WHEN 'month' THEN 1 WHEN 'quarter' THEN 3 ELSE 12 END))::DATE - 1 AS last_day,
    regexp_matches(period_label, '年..?月') AS taken_as_monthly, row_count
FROM (
    SELECT *, replace(translate(period_label, variants, plain), ' ', '') AS folded,
        try_cast(regexp_extract(folded, '^([0-9]{4})年', 1) AS INTEGER) AS y,
        try_cast(regexp_extract(folded, '年([0-9]{1,2})', 1) AS INTEGER) AS m,
        try_cast(regexp_extract(folded, '^.{5}[0-9]{1,2}~([0-9]{1,2})月p?$', 1) AS INTEGER) AS n,
        CASE WHEN y IS NULL OR y NOT BETWEEN 1900 AND 2099 THEN 'unknown'
            WHEN regexp_full_match(folded[6:], '[0-9]{1,2}月分?p?') AND m BETWEEN 1 AND 12 THEN 'month'
            WHEN m IN (1, 4, 7, 10) AND n = m + 2 THEN 'quarter'
            WHEN folded[6:] IN ('', 'p') THEN 'year'
            WHEN folded[6:] IN ('度', '度p') THEN 'fiscal_year'
            ELSE 'unknown' END AS kind
    FROM (SELECT period_label, count(*) AS row_count FROM observations GROUP BY 1), width_forms
    WHERE period_label IS NOT NULL
)
