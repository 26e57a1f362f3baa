SELECT DISTINCT row_id, load_id, feed, tab_code, item, industry, area_code, area, period_label, unit, value
FROM observations JOIN load_log AS own USING (load_id)
WHERE NOT EXISTS (
    SELECT 1 FROM load_log AS later
    WHERE later.feed = own.feed AND later.write_mode = 'truncate'
        AND (later.started_at, later.load_id) > (own.started_at, own.load_id)
        AND later.load_id IN (SELECT load_id FROM observations)
)
