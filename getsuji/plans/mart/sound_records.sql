-- uses: good_records, landed_file_checks
SELECT * FROM good_records WHERE file_id IN (
    SELECT coalesce(max(file_id) FILTER (last_sound), last(file_id ORDER BY landed_at, file_id))
    FROM good_records JOIN landed_file_checks USING (file_id, object_name)
    GROUP BY object_name
)
