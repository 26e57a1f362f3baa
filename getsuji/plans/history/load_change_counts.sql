-- uses: successive_statements
SELECT load_id, count(*) FILTER (provisional_before IS NULL) AS new_cells,
    count(*) FILTER (provisional > provisional_before) AS reverted,
    count(*) FILTER (provisional < provisional_before) AS finalised,
    count(*) FILTER (provisional = provisional_before AND value IS DISTINCT FROM value_before) AS revised,
    count(*) FILTER (provisional = provisional_before AND value IS NOT DISTINCT FROM value_before) AS unchanged
FROM successive_statements
GROUP BY load_id
