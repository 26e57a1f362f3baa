SELECT file_id, object_name, previous_file_id,
    previous_file_id IS NOT NULL AND csv_text IS NOT DISTINCT FROM previous_text AS identical,
    len(content) - len(list_intersect(content, previous_content)) AS added_lines,
    len(previous_content) - len(list_intersect(content, previous_content)) AS removed_lines
FROM (
    SELECT *, lag(file_id) OVER versions AS previous_file_id, lag(csv_text) OVER versions AS previous_text,
        coalesce(lag(content) OVER versions, []) AS previous_content
    FROM (
        SELECT *, list_distinct([
            line FOR line IN regexp_split_to_array(coalesce(csv_text, ''), '\r?\n')[2:] IF line <> ''
        ]) AS content
        FROM landed_files
    )
    WINDOW versions AS (PARTITION BY object_name ORDER BY landed_at, file_id)
)
