WITH stacked AS (
    SELECT 'habitable_planets' AS source, * FROM habitable_planets
    UNION ALL BY NAME
    SELECT 'unhabitable_planets' AS source, * FROM unhabitable_planets
)
SELECT Planet_Name, count(*) AS rows, count(DISTINCT source) AS sources,
       count(DISTINCT to_json(struct_pack(* COLUMNS(* EXCLUDE (source, Planet_Name))))) AS versions,
       count(DISTINCT Planet_Habitability) AS labels
FROM stacked
GROUP BY Planet_Name
HAVING count(*) > 1
