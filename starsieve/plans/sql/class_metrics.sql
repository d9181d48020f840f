WITH stacked AS (
    SELECT 'habitable_planets' AS source, * FROM habitable_planets
    UNION ALL BY NAME
    SELECT 'unhabitable_planets' AS source, * FROM unhabitable_planets
),
prepared AS (
    SELECT Planet_Name,
           CASE WHEN lower(CAST(Planet_Mass AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(Planet_Mass AS DOUBLE) END AS Planet_Mass,
           CASE WHEN lower(CAST(Planet_Radius AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(Planet_Radius AS DOUBLE) END AS Planet_Radius,
           CASE WHEN lower(CAST(Planet_Period AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(Planet_Period AS DOUBLE) END AS Planet_Period,
           CASE WHEN lower(CAST(Planet_Semimajor_Axis AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(Planet_Semimajor_Axis AS DOUBLE) END AS Planet_Semimajor_Axis,
           CASE WHEN lower(CAST(Planet_Gravity AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(Planet_Gravity AS DOUBLE) END AS Planet_Gravity,
           CASE WHEN lower(CAST(Planet_Density AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(Planet_Density AS DOUBLE) END AS Planet_Density,
           CASE WHEN lower(CAST(Planet_Hill_Sphere AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(Planet_Hill_Sphere AS DOUBLE) END AS Planet_Hill_Sphere,
           CASE WHEN lower(CAST(Planet_Distance AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(Planet_Distance AS DOUBLE) END AS Planet_Distance,
           CASE WHEN lower(CAST(Planet_Periastron AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(Planet_Periastron AS DOUBLE) END AS Planet_Periastron,
           CASE WHEN lower(CAST(Planet_Apastron AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(Planet_Apastron AS DOUBLE) END AS Planet_Apastron,
           CASE WHEN lower(CAST(Planet_Flux AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(Planet_Flux AS DOUBLE) END AS Planet_Flux,
           CASE WHEN lower(CAST(Planet_Equilibrium_Temperature AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(Planet_Equilibrium_Temperature AS DOUBLE) END AS Planet_Equilibrium_Temperature,
           CASE WHEN lower(CAST(Planet_Surface_Temperature AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(Planet_Surface_Temperature AS DOUBLE) END AS Planet_Surface_Temperature,
           CASE WHEN lower(CAST(Planet_Earth_Similarity_Index AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(Planet_Earth_Similarity_Index AS DOUBLE) END AS Planet_Earth_Similarity_Index,
           CASE WHEN lower(CAST(Star_Magnitude AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(Star_Magnitude AS DOUBLE) END AS Star_Magnitude,
           CASE WHEN lower(CAST(Star_Distance AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(Star_Distance AS DOUBLE) END AS Star_Distance,
           CASE WHEN lower(CAST(Star_Temperature AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(Star_Temperature AS DOUBLE) END AS Star_Temperature,
           CASE WHEN lower(CAST(Star_Mass AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(Star_Mass AS DOUBLE) END AS Star_Mass,
           CASE WHEN lower(CAST(Star_Radius AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(Star_Radius AS DOUBLE) END AS Star_Radius,
           CASE WHEN lower(CAST(Star_Luminosity AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(Star_Luminosity AS DOUBLE) END AS Star_Luminosity,
           CASE WHEN lower(CAST(Star_Snow_Line AS VARCHAR)) LIKE '%nan' THEN NULL ELSE CAST(Star_Snow_Line AS DOUBLE) END AS Star_Snow_Line,
           Planet_Type, Planet_Temperature_Type, Star_Temperature_Type,
           CASE WHEN Planet_Habitability = 2 THEN 1 ELSE Planet_Habitability END AS label
    FROM stacked
),
names AS (SELECT DISTINCT Planet_Name FROM prepared),
ranked AS (
    SELECT Planet_Name, row_number() OVER (ORDER BY md5('42:' || Planet_Name), Planet_Name) AS rn,
           count(*) OVER () AS n
    FROM names
),
split AS (SELECT Planet_Name, rn <= ceil(0.2 * n) AS is_test FROM ranked),
tagged AS (SELECT p.Planet_Name, s.is_test, p.* EXCLUDE (Planet_Name) FROM prepared p JOIN split s USING (Planet_Name)),
train AS (SELECT * FROM tagged WHERE NOT is_test),
scored AS (SELECT label, CASE WHEN Planet_Temperature_Type = 'Warm' AND lower(CAST(Planet_Flux AS VARCHAR)) NOT LIKE '%nan' AND Planet_Flux BETWEEN 0.3 AND 1.5 THEN 1 ELSE 0 END AS prediction FROM tagged WHERE is_test),
classes AS (SELECT label AS class FROM scored UNION SELECT prediction FROM scored),
cm AS (
    SELECT c.class,
           (SELECT count(*) FROM scored WHERE label = c.class) AS support,
           (SELECT count(*) FROM scored WHERE prediction = c.class) AS predicted,
           (SELECT count(*) FROM scored WHERE label = c.class AND prediction = c.class) AS tp
    FROM classes c WHERE c.class IS NOT NULL
),
metrics AS (
    SELECT class,
           CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
           CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
           CASE WHEN predicted + support = 0 THEN 0.0 ELSE 2 * tp / (predicted + support) END AS f1,
           support
    FROM cm
)
SELECT class, precision, recall, f1, support FROM metrics
