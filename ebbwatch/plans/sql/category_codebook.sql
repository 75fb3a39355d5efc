WITH counts AS (
    SELECT column_name, category, count(*) AS n
    FROM subscribers UNPIVOT (category FOR column_name IN (
        asl_flag, refurb_new, creditcd, mailorder, webcap, truck, rv, ownrent, forgntvl,
        area, prizm_social_one, crclscod, marital, occup, dwlltype
    ))
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS place,
        row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category) = 1 AS commonest,
        CASE WHEN column_name IN ('area', 'prizm_social_one', 'crclscod') THEN 'label'
            WHEN column_name NOT IN ('marital', 'occup', 'dwlltype') THEN 'flag'
            WHEN count(*) OVER (PARTITION BY column_name) <= 8 THEN 'one_hot'
            ELSE 'dropped'
        END AS encoding
    FROM counts
)
SELECT column_name, category, n, encoding,
    CASE encoding WHEN 'flag' THEN commonest::INT WHEN 'label' THEN place::INT WHEN 'one_hot' THEN (place > 0)::INT END
        AS code,
    if(encoding = 'one_hot' AND place > 0, column_name || '_' || category, NULL) AS indicator
FROM ranked
