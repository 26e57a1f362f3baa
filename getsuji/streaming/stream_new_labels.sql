SELECT industry, loaded_at AS first_seen, load_id AS first_load_id, area_code AS first_area_code,
    max(loaded_at) OVER (PARTITION BY industry) AS last_seen, regexp_matches(industry, '^[0-9]') AS has_code
FROM observations
WHERE industry IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY industry ORDER BY loaded_at, row_id) = 1
