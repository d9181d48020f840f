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
means AS (
    SELECT 'Planet_Mass' AS column_name, 0 AS ord, avg(Planet_Mass) AS fill_value, count(Planet_Mass) AS present_rows FROM train
    UNION ALL
    SELECT 'Planet_Radius' AS column_name, 1 AS ord, avg(Planet_Radius) AS fill_value, count(Planet_Radius) AS present_rows FROM train
    UNION ALL
    SELECT 'Planet_Period' AS column_name, 2 AS ord, avg(Planet_Period) AS fill_value, count(Planet_Period) AS present_rows FROM train
    UNION ALL
    SELECT 'Planet_Semimajor_Axis' AS column_name, 3 AS ord, avg(Planet_Semimajor_Axis) AS fill_value, count(Planet_Semimajor_Axis) AS present_rows FROM train
    UNION ALL
    SELECT 'Planet_Gravity' AS column_name, 4 AS ord, avg(Planet_Gravity) AS fill_value, count(Planet_Gravity) AS present_rows FROM train
    UNION ALL
    SELECT 'Planet_Density' AS column_name, 5 AS ord, avg(Planet_Density) AS fill_value, count(Planet_Density) AS present_rows FROM train
    UNION ALL
    SELECT 'Planet_Hill_Sphere' AS column_name, 6 AS ord, avg(Planet_Hill_Sphere) AS fill_value, count(Planet_Hill_Sphere) AS present_rows FROM train
    UNION ALL
    SELECT 'Planet_Distance' AS column_name, 7 AS ord, avg(Planet_Distance) AS fill_value, count(Planet_Distance) AS present_rows FROM train
    UNION ALL
    SELECT 'Planet_Periastron' AS column_name, 8 AS ord, avg(Planet_Periastron) AS fill_value, count(Planet_Periastron) AS present_rows FROM train
    UNION ALL
    SELECT 'Planet_Apastron' AS column_name, 9 AS ord, avg(Planet_Apastron) AS fill_value, count(Planet_Apastron) AS present_rows FROM train
    UNION ALL
    SELECT 'Planet_Flux' AS column_name, 10 AS ord, avg(Planet_Flux) AS fill_value, count(Planet_Flux) AS present_rows FROM train
    UNION ALL
    SELECT 'Planet_Equilibrium_Temperature' AS column_name, 11 AS ord, avg(Planet_Equilibrium_Temperature) AS fill_value, count(Planet_Equilibrium_Temperature) AS present_rows FROM train
    UNION ALL
    SELECT 'Planet_Surface_Temperature' AS column_name, 12 AS ord, avg(Planet_Surface_Temperature) AS fill_value, count(Planet_Surface_Temperature) AS present_rows FROM train
    UNION ALL
    SELECT 'Planet_Earth_Similarity_Index' AS column_name, 13 AS ord, avg(Planet_Earth_Similarity_Index) AS fill_value, count(Planet_Earth_Similarity_Index) AS present_rows FROM train
    UNION ALL
    SELECT 'Star_Magnitude' AS column_name, 14 AS ord, avg(Star_Magnitude) AS fill_value, count(Star_Magnitude) AS present_rows FROM train
    UNION ALL
    SELECT 'Star_Distance' AS column_name, 15 AS ord, avg(Star_Distance) AS fill_value, count(Star_Distance) AS present_rows FROM train
    UNION ALL
    SELECT 'Star_Temperature' AS column_name, 16 AS ord, avg(Star_Temperature) AS fill_value, count(Star_Temperature) AS present_rows FROM train
    UNION ALL
    SELECT 'Star_Mass' AS column_name, 17 AS ord, avg(Star_Mass) AS fill_value, count(Star_Mass) AS present_rows FROM train
    UNION ALL
    SELECT 'Star_Radius' AS column_name, 18 AS ord, avg(Star_Radius) AS fill_value, count(Star_Radius) AS present_rows FROM train
    UNION ALL
    SELECT 'Star_Luminosity' AS column_name, 19 AS ord, avg(Star_Luminosity) AS fill_value, count(Star_Luminosity) AS present_rows FROM train
    UNION ALL
    SELECT 'Star_Snow_Line' AS column_name, 20 AS ord, avg(Star_Snow_Line) AS fill_value, count(Star_Snow_Line) AS present_rows FROM train
),
modes AS (
    SELECT * FROM (SELECT 'Planet_Type' AS column_name, Planet_Type AS fill_value, count(*) AS value_rows FROM train
                   WHERE Planet_Type IS NOT NULL GROUP BY Planet_Type ORDER BY value_rows DESC, fill_value LIMIT 1)
    UNION ALL
    SELECT * FROM (SELECT 'Planet_Temperature_Type' AS column_name, Planet_Temperature_Type AS fill_value, count(*) AS value_rows FROM train
                   WHERE Planet_Temperature_Type IS NOT NULL GROUP BY Planet_Temperature_Type ORDER BY value_rows DESC, fill_value LIMIT 1)
    UNION ALL
    SELECT * FROM (SELECT 'Star_Temperature_Type' AS column_name, Star_Temperature_Type AS fill_value, count(*) AS value_rows FROM train
                   WHERE Star_Temperature_Type IS NOT NULL GROUP BY Star_Temperature_Type ORDER BY value_rows DESC, fill_value LIMIT 1)
),
mode_applied AS (
    SELECT Planet_Name, is_test, label,
           coalesce(Planet_Type, (SELECT fill_value FROM modes WHERE column_name = 'Planet_Type')) AS Planet_Type,
           coalesce(Planet_Temperature_Type, (SELECT fill_value FROM modes WHERE column_name = 'Planet_Temperature_Type')) AS Planet_Temperature_Type,
           coalesce(Star_Temperature_Type, (SELECT fill_value FROM modes WHERE column_name = 'Star_Temperature_Type')) AS Star_Temperature_Type
    FROM tagged
),
vocab AS (
    SELECT column_name, category, CAST(row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS INTEGER) AS slot
    FROM (
        SELECT 'Planet_Type' AS column_name, Planet_Type AS category FROM mode_applied WHERE NOT is_test AND Planet_Type IS NOT NULL
        UNION
        SELECT 'Planet_Temperature_Type' AS column_name, Planet_Temperature_Type AS category FROM mode_applied WHERE NOT is_test AND Planet_Temperature_Type IS NOT NULL
        UNION
        SELECT 'Star_Temperature_Type' AS column_name, Star_Temperature_Type AS category FROM mode_applied WHERE NOT is_test AND Star_Temperature_Type IS NOT NULL
    )
),
filled AS (
    SELECT t.*,
           coalesce(t.Planet_Type, (SELECT fill_value FROM modes WHERE column_name = 'Planet_Type')) AS Planet_Type_filled,
           coalesce(t.Planet_Temperature_Type, (SELECT fill_value FROM modes WHERE column_name = 'Planet_Temperature_Type')) AS Planet_Temperature_Type_filled,
           coalesce(t.Star_Temperature_Type, (SELECT fill_value FROM modes WHERE column_name = 'Star_Temperature_Type')) AS Star_Temperature_Type_filled
    FROM tagged t
)
SELECT Planet_Name, is_test, label,
       list_concat([coalesce(Planet_Mass, (SELECT fill_value FROM means WHERE column_name = 'Planet_Mass')), coalesce(Planet_Radius, (SELECT fill_value FROM means WHERE column_name = 'Planet_Radius')), coalesce(Planet_Period, (SELECT fill_value FROM means WHERE column_name = 'Planet_Period')), coalesce(Planet_Semimajor_Axis, (SELECT fill_value FROM means WHERE column_name = 'Planet_Semimajor_Axis')), coalesce(Planet_Gravity, (SELECT fill_value FROM means WHERE column_name = 'Planet_Gravity')), coalesce(Planet_Density, (SELECT fill_value FROM means WHERE column_name = 'Planet_Density')), coalesce(Planet_Hill_Sphere, (SELECT fill_value FROM means WHERE column_name = 'Planet_Hill_Sphere')), coalesce(Planet_Distance, (SELECT fill_value FROM means WHERE column_name = 'Planet_Distance')), coalesce(Planet_Periastron, (SELECT fill_value FROM means WHERE column_name = 'Planet_Periastron')), coalesce(Planet_Apastron, (SELECT fill_value FROM means WHERE column_name = 'Planet_Apastron')), coalesce(Planet_Flux, (SELECT fill_value FROM means WHERE column_name = 'Planet_Flux')), coalesce(Planet_Equilibrium_Temperature, (SELECT fill_value FROM means WHERE column_name = 'Planet_Equilibrium_Temperature')), coalesce(Planet_Surface_Temperature, (SELECT fill_value FROM means WHERE column_name = 'Planet_Surface_Temperature')), coalesce(Planet_Earth_Similarity_Index, (SELECT fill_value FROM means WHERE column_name = 'Planet_Earth_Similarity_Index')), coalesce(Star_Magnitude, (SELECT fill_value FROM means WHERE column_name = 'Star_Magnitude')), coalesce(Star_Distance, (SELECT fill_value FROM means WHERE column_name = 'Star_Distance')), coalesce(Star_Temperature, (SELECT fill_value FROM means WHERE column_name = 'Star_Temperature')), coalesce(Star_Mass, (SELECT fill_value FROM means WHERE column_name = 'Star_Mass')), coalesce(Star_Radius, (SELECT fill_value FROM means WHERE column_name = 'Star_Radius')), coalesce(Star_Luminosity, (SELECT fill_value FROM means WHERE column_name = 'Star_Luminosity')), coalesce(Star_Snow_Line, (SELECT fill_value FROM means WHERE column_name = 'Star_Snow_Line'))],
           coalesce(list_transform((SELECT list(category ORDER BY slot) FROM vocab WHERE column_name = 'Planet_Type'), lambda x: CASE WHEN x = Planet_Type_filled THEN 1.0 ELSE 0.0 END), []::DOUBLE[]),
           coalesce(list_transform((SELECT list(category ORDER BY slot) FROM vocab WHERE column_name = 'Planet_Temperature_Type'), lambda x: CASE WHEN x = Planet_Temperature_Type_filled THEN 1.0 ELSE 0.0 END), []::DOUBLE[]),
           coalesce(list_transform((SELECT list(category ORDER BY slot) FROM vocab WHERE column_name = 'Star_Temperature_Type'), lambda x: CASE WHEN x = Star_Temperature_Type_filled THEN 1.0 ELSE 0.0 END), []::DOUBLE[])) AS features
FROM filled
