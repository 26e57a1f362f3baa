-- uses: landed_lines
SELECT file_id, position::INTEGER AS position, column_name, count(field) AS filled_count,
    CASE WHEN count(field) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(field, '-?(0|[1-9][0-9]{0,17})')) THEN 'integer'
        WHEN bool_and(regexp_full_match(field, '-?(0|[1-9][0-9]*)([.][0-9]+)?')) THEN 'float'
        ELSE 'string' END AS inferred_type
FROM (
    SELECT head.*, if(len(line.fields) = width, nullif(line.fields[position], ''), NULL) AS field
    FROM (
        SELECT file_id, len(fields) AS width, unnest(fields) AS column_name, generate_subscripts(fields, 1) AS position
        FROM landed_lines
        WHERE line_no = 1
    ) AS head
    LEFT JOIN (SELECT * FROM landed_lines WHERE line_no > 1) AS line USING (file_id)
)
GROUP BY 1, 2, 3
