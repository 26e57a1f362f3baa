-- uses: extract_national_table
SELECT release_no, dataset_id,
    'extracts/' || if(regexp_full_match(dataset_id, '[0-9A-Za-z][0-9A-Za-z._-]{0,99}'),
        dataset_id, '~' || sha256(coalesce(dataset_id, ''))) || '.csv' AS path,
    count(*) AS row_count, sum(value) AS value_sum
FROM extract_national_table, (VALUES (1), (2)) AS releases(release_no)
WHERE release_no = 2 OR period_label IS NULL OR NOT ends_with(period_label, 'p')
GROUP BY 1, 2
