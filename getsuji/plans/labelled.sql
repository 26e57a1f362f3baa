-- Every observation once, with what its labels mean under the strict rules.
SELECT *,
    CASE WHEN regexp_full_match(period_label, '(19|20)[0-9]{2}年([1-9]|1[0-2])月(  p)?')
        THEN try_strptime(split_part(period_label, '月', 1), '%Y年%m')::DATE END AS month,
    ends_with(period_label, 'p') AS provisional,
    CASE WHEN contains(industry, 'うち') THEN NULL
        WHEN regexp_matches(industry, '^4([^0-9]|$)') THEN 46
        ELSE try_cast(regexp_extract(industry, '^[0-9][0-9]?') AS INTEGER) END AS middle_category,
    CASE WHEN regexp_matches(industry, '^[GHKLMNOPRＧＨＫＬＭＮＯＰＲ]')
        THEN translate(left(industry, 1), 'ＧＨＫＬＭＮＯＰＲ', 'GHKLMNOPR') END AS letter
FROM (SELECT DISTINCT * FROM observations)
