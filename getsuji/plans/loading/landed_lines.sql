-- Every line that is not empty, with its unquoted fields, which are null if the line is not well formed.
SELECT file_id, object_name, landed_at, line_no::INTEGER AS line_no, line_text,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        CASE WHEN field[1] = '"' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
        FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')
    ] END AS fields,
    coalesce(len(fields) = 8 AND regexp_full_match(fields[8], '(-?[0-9]+([.][0-9]+)?)?'), false) AS loadable
FROM (
    SELECT file_id, object_name, landed_at, unnest(lines) AS line_text, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM landed_files
    )
)
WHERE line_text <> ''
