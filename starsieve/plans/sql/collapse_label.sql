WITH stacked AS (
    SELECT 'habitable_planets' AS source, * FROM habitable_planets
    UNION ALL BY NAME
    SELECT 'unhabitable_planets' AS source, * FROM unhabitable_planets
)
SELECT Planet_Name, CASE WHEN Planet_Habitability = 2 THEN 1 ELSE Planet_Habitability END AS Planet_Habitability FROM stacked
