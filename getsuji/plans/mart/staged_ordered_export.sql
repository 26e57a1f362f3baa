-- uses: stage_monthly
SELECT row_number() OVER (
    ORDER BY industry NULLS FIRST, date, item NULLS FIRST, area NULLS FIRST, value NULLS FIRST, unit NULLS FIRST
) AS position, *
FROM stage_monthly
