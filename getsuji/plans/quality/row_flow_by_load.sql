SELECT load_id, count(*) AS raw_rows, count(*) FILTER (staged) AS staged_rows,
    count(*) FILTER (staged AND excluded) AS excluded_rows,
    count(*) FILTER (categorised) AS categorised_rows,
    staged_rows - excluded_rows - categorised_rows AS heading_rows,
    count(*) FILTER (categorised AND value IS NULL) AS null_value_rows
FROM (
    SELECT *, regexp_matches(period_label, '年..?月') AS staged,
        coalesce(industry IN ('82aうち社会教育，職業・教育支援施設', '82bうち学習塾，教養・技能教授業'), true) AS excluded,
        staged AND NOT excluded AND regexp_full_match(industry, '[0-9].*|(..)?その他') AS categorised
    FROM observations
)
GROUP BY load_id
