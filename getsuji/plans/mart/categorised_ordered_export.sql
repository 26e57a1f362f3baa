-- uses: categorise_industries
SELECT row_number() OVER (
    ORDER BY middle_category NULLS FIRST, date, item NULLS FIRST, area NULLS FIRST,
        middle_category_name NULLS FIRST, value NULLS FIRST, unit NULLS FIRST
) AS position, *
FROM categorise_industries
