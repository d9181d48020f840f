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
imp AS (SELECT label,
    coalesce(Planet_Mass, (SELECT fill_value FROM means WHERE column_name = 'Planet_Mass')) AS Planet_Mass,
    coalesce(Planet_Radius, (SELECT fill_value FROM means WHERE column_name = 'Planet_Radius')) AS Planet_Radius,
    coalesce(Planet_Period, (SELECT fill_value FROM means WHERE column_name = 'Planet_Period')) AS Planet_Period,
    coalesce(Planet_Semimajor_Axis, (SELECT fill_value FROM means WHERE column_name = 'Planet_Semimajor_Axis')) AS Planet_Semimajor_Axis,
    coalesce(Planet_Gravity, (SELECT fill_value FROM means WHERE column_name = 'Planet_Gravity')) AS Planet_Gravity,
    coalesce(Planet_Density, (SELECT fill_value FROM means WHERE column_name = 'Planet_Density')) AS Planet_Density,
    coalesce(Planet_Hill_Sphere, (SELECT fill_value FROM means WHERE column_name = 'Planet_Hill_Sphere')) AS Planet_Hill_Sphere,
    coalesce(Planet_Distance, (SELECT fill_value FROM means WHERE column_name = 'Planet_Distance')) AS Planet_Distance,
    coalesce(Planet_Periastron, (SELECT fill_value FROM means WHERE column_name = 'Planet_Periastron')) AS Planet_Periastron,
    coalesce(Planet_Apastron, (SELECT fill_value FROM means WHERE column_name = 'Planet_Apastron')) AS Planet_Apastron,
    coalesce(Planet_Flux, (SELECT fill_value FROM means WHERE column_name = 'Planet_Flux')) AS Planet_Flux,
    coalesce(Planet_Equilibrium_Temperature, (SELECT fill_value FROM means WHERE column_name = 'Planet_Equilibrium_Temperature')) AS Planet_Equilibrium_Temperature,
    coalesce(Planet_Surface_Temperature, (SELECT fill_value FROM means WHERE column_name = 'Planet_Surface_Temperature')) AS Planet_Surface_Temperature,
    coalesce(Planet_Earth_Similarity_Index, (SELECT fill_value FROM means WHERE column_name = 'Planet_Earth_Similarity_Index')) AS Planet_Earth_Similarity_Index,
    coalesce(Star_Magnitude, (SELECT fill_value FROM means WHERE column_name = 'Star_Magnitude')) AS Star_Magnitude,
    coalesce(Star_Distance, (SELECT fill_value FROM means WHERE column_name = 'Star_Distance')) AS Star_Distance,
    coalesce(Star_Temperature, (SELECT fill_value FROM means WHERE column_name = 'Star_Temperature')) AS Star_Temperature,
    coalesce(Star_Mass, (SELECT fill_value FROM means WHERE column_name = 'Star_Mass')) AS Star_Mass,
    coalesce(Star_Radius, (SELECT fill_value FROM means WHERE column_name = 'Star_Radius')) AS Star_Radius,
    coalesce(Star_Luminosity, (SELECT fill_value FROM means WHERE column_name = 'Star_Luminosity')) AS Star_Luminosity,
    coalesce(Star_Snow_Line, (SELECT fill_value FROM means WHERE column_name = 'Star_Snow_Line')) AS Star_Snow_Line
    FROM train),
q16 AS (
    SELECT 'Planet_Mass' AS column_name, 0 AS ord,
           CASE WHEN (SELECT count(DISTINCT Planet_Mass) FROM imp) <= 16
                THEN (SELECT coalesce(list((v + nv) / 2 ORDER BY v), []::DOUBLE[]) FROM (SELECT v, lead(v) OVER (ORDER BY v) AS nv FROM (SELECT DISTINCT Planet_Mass AS v FROM imp)) WHERE nv IS NOT NULL)
                ELSE (SELECT list_sort(list_distinct(quantile_cont(Planet_Mass, [0.0625, 0.125, 0.1875, 0.25, 0.3125, 0.375, 0.4375, 0.5, 0.5625, 0.625, 0.6875, 0.75, 0.8125, 0.875, 0.9375]))) FROM imp) END AS thresholds
    UNION ALL
    SELECT 'Planet_Radius' AS column_name, 1 AS ord,
           CASE WHEN (SELECT count(DISTINCT Planet_Radius) FROM imp) <= 16
                THEN (SELECT coalesce(list((v + nv) / 2 ORDER BY v), []::DOUBLE[]) FROM (SELECT v, lead(v) OVER (ORDER BY v) AS nv FROM (SELECT DISTINCT Planet_Radius AS v FROM imp)) WHERE nv IS NOT NULL)
                ELSE (SELECT list_sort(list_distinct(quantile_cont(Planet_Radius, [0.0625, 0.125, 0.1875, 0.25, 0.3125, 0.375, 0.4375, 0.5, 0.5625, 0.625, 0.6875, 0.75, 0.8125, 0.875, 0.9375]))) FROM imp) END AS thresholds
    UNION ALL
    SELECT 'Planet_Period' AS column_name, 2 AS ord,
           CASE WHEN (SELECT count(DISTINCT Planet_Period) FROM imp) <= 16
                THEN (SELECT coalesce(list((v + nv) / 2 ORDER BY v), []::DOUBLE[]) FROM (SELECT v, lead(v) OVER (ORDER BY v) AS nv FROM (SELECT DISTINCT Planet_Period AS v FROM imp)) WHERE nv IS NOT NULL)
                ELSE (SELECT list_sort(list_distinct(quantile_cont(Planet_Period, [0.0625, 0.125, 0.1875, 0.25, 0.3125, 0.375, 0.4375, 0.5, 0.5625, 0.625, 0.6875, 0.75, 0.8125, 0.875, 0.9375]))) FROM imp) END AS thresholds
    UNION ALL
    SELECT 'Planet_Semimajor_Axis' AS column_name, 3 AS ord,
           CASE WHEN (SELECT count(DISTINCT Planet_Semimajor_Axis) FROM imp) <= 16
                THEN (SELECT coalesce(list((v + nv) / 2 ORDER BY v), []::DOUBLE[]) FROM (SELECT v, lead(v) OVER (ORDER BY v) AS nv FROM (SELECT DISTINCT Planet_Semimajor_Axis AS v FROM imp)) WHERE nv IS NOT NULL)
                ELSE (SELECT list_sort(list_distinct(quantile_cont(Planet_Semimajor_Axis, [0.0625, 0.125, 0.1875, 0.25, 0.3125, 0.375, 0.4375, 0.5, 0.5625, 0.625, 0.6875, 0.75, 0.8125, 0.875, 0.9375]))) FROM imp) END AS thresholds
    UNION ALL
    SELECT 'Planet_Gravity' AS column_name, 4 AS ord,
           CASE WHEN (SELECT count(DISTINCT Planet_Gravity) FROM imp) <= 16
                THEN (SELECT coalesce(list((v + nv) / 2 ORDER BY v), []::DOUBLE[]) FROM (SELECT v, lead(v) OVER (ORDER BY v) AS nv FROM (SELECT DISTINCT Planet_Gravity AS v FROM imp)) WHERE nv IS NOT NULL)
                ELSE (SELECT list_sort(list_distinct(quantile_cont(Planet_Gravity, [0.0625, 0.125, 0.1875, 0.25, 0.3125, 0.375, 0.4375, 0.5, 0.5625, 0.625, 0.6875, 0.75, 0.8125, 0.875, 0.9375]))) FROM imp) END AS thresholds
    UNION ALL
    SELECT 'Planet_Density' AS column_name, 5 AS ord,
           CASE WHEN (SELECT count(DISTINCT Planet_Density) FROM imp) <= 16
                THEN (SELECT coalesce(list((v + nv) / 2 ORDER BY v), []::DOUBLE[]) FROM (SELECT v, lead(v) OVER (ORDER BY v) AS nv FROM (SELECT DISTINCT Planet_Density AS v FROM imp)) WHERE nv IS NOT NULL)
                ELSE (SELECT list_sort(list_distinct(quantile_cont(Planet_Density, [0.0625, 0.125, 0.1875, 0.25, 0.3125, 0.375, 0.4375, 0.5, 0.5625, 0.625, 0.6875, 0.75, 0.8125, 0.875, 0.9375]))) FROM imp) END AS thresholds
    UNION ALL
    SELECT 'Planet_Hill_Sphere' AS column_name, 6 AS ord,
           CASE WHEN (SELECT count(DISTINCT Planet_Hill_Sphere) FROM imp) <= 16
                THEN (SELECT coalesce(list((v + nv) / 2 ORDER BY v), []::DOUBLE[]) FROM (SELECT v, lead(v) OVER (ORDER BY v) AS nv FROM (SELECT DISTINCT Planet_Hill_Sphere AS v FROM imp)) WHERE nv IS NOT NULL)
                ELSE (SELECT list_sort(list_distinct(quantile_cont(Planet_Hill_Sphere, [0.0625, 0.125, 0.1875, 0.25, 0.3125, 0.375, 0.4375, 0.5, 0.5625, 0.625, 0.6875, 0.75, 0.8125, 0.875, 0.9375]))) FROM imp) END AS thresholds
    UNION ALL
    SELECT 'Planet_Distance' AS column_name, 7 AS ord,
           CASE WHEN (SELECT count(DISTINCT Planet_Distance) FROM imp) <= 16
                THEN (SELECT coalesce(list((v + nv) / 2 ORDER BY v), []::DOUBLE[]) FROM (SELECT v, lead(v) OVER (ORDER BY v) AS nv FROM (SELECT DISTINCT Planet_Distance AS v FROM imp)) WHERE nv IS NOT NULL)
                ELSE (SELECT list_sort(list_distinct(quantile_cont(Planet_Distance, [0.0625, 0.125, 0.1875, 0.25, 0.3125, 0.375, 0.4375, 0.5, 0.5625, 0.625, 0.6875, 0.75, 0.8125, 0.875, 0.9375]))) FROM imp) END AS thresholds
    UNION ALL
    SELECT 'Planet_Periastron' AS column_name, 8 AS ord,
           CASE WHEN (SELECT count(DISTINCT Planet_Periastron) FROM imp) <= 16
                THEN (SELECT coalesce(list((v + nv) / 2 ORDER BY v), []::DOUBLE[]) FROM (SELECT v, lead(v) OVER (ORDER BY v) AS nv FROM (SELECT DISTINCT Planet_Periastron AS v FROM imp)) WHERE nv IS NOT NULL)
                ELSE (SELECT list_sort(list_distinct(quantile_cont(Planet_Periastron, [0.0625, 0.125, 0.1875, 0.25, 0.3125, 0.375, 0.4375, 0.5, 0.5625, 0.625, 0.6875, 0.75, 0.8125, 0.875, 0.9375]))) FROM imp) END AS thresholds
    UNION ALL
    SELECT 'Planet_Apastron' AS column_name, 9 AS ord,
           CASE WHEN (SELECT count(DISTINCT Planet_Apastron) FROM imp) <= 16
                THEN (SELECT coalesce(list((v + nv) / 2 ORDER BY v), []::DOUBLE[]) FROM (SELECT v, lead(v) OVER (ORDER BY v) AS nv FROM (SELECT DISTINCT Planet_Apastron AS v FROM imp)) WHERE nv IS NOT NULL)
                ELSE (SELECT list_sort(list_distinct(quantile_cont(Planet_Apastron, [0.0625, 0.125, 0.1875, 0.25, 0.3125, 0.375, 0.4375, 0.5, 0.5625, 0.625, 0.6875, 0.75, 0.8125, 0.875, 0.9375]))) FROM imp) END AS thresholds
    UNION ALL
    SELECT 'Planet_Flux' AS column_name, 10 AS ord,
           CASE WHEN (SELECT count(DISTINCT Planet_Flux) FROM imp) <= 16
                THEN (SELECT coalesce(list((v + nv) / 2 ORDER BY v), []::DOUBLE[]) FROM (SELECT v, lead(v) OVER (ORDER BY v) AS nv FROM (SELECT DISTINCT Planet_Flux AS v FROM imp)) WHERE nv IS NOT NULL)
                ELSE (SELECT list_sort(list_distinct(quantile_cont(Planet_Flux, [0.0625, 0.125, 0.1875, 0.25, 0.3125, 0.375, 0.4375, 0.5, 0.5625, 0.625, 0.6875, 0.75, 0.8125, 0.875, 0.9375]))) FROM imp) END AS thresholds
    UNION ALL
    SELECT 'Planet_Equilibrium_Temperature' AS column_name, 11 AS ord,
           CASE WHEN (SELECT count(DISTINCT Planet_Equilibrium_Temperature) FROM imp) <= 16
                THEN (SELECT coalesce(list((v + nv) / 2 ORDER BY v), []::DOUBLE[]) FROM (SELECT v, lead(v) OVER (ORDER BY v) AS nv FROM (SELECT DISTINCT Planet_Equilibrium_Temperature AS v FROM imp)) WHERE nv IS NOT NULL)
                ELSE (SELECT list_sort(list_distinct(quantile_cont(Planet_Equilibrium_Temperature, [0.0625, 0.125, 0.1875, 0.25, 0.3125, 0.375, 0.4375, 0.5, 0.5625, 0.625, 0.6875, 0.75, 0.8125, 0.875, 0.9375]))) FROM imp) END AS thresholds
    UNION ALL
    SELECT 'Planet_Surface_Temperature' AS column_name, 12 AS ord,
           CASE WHEN (SELECT count(DISTINCT Planet_Surface_Temperature) FROM imp) <= 16
                THEN (SELECT coalesce(list((v + nv) / 2 ORDER BY v), []::DOUBLE[]) FROM (SELECT v, lead(v) OVER (ORDER BY v) AS nv FROM (SELECT DISTINCT Planet_Surface_Temperature AS v FROM imp)) WHERE nv IS NOT NULL)
                ELSE (SELECT list_sort(list_distinct(quantile_cont(Planet_Surface_Temperature, [0.0625, 0.125, 0.1875, 0.25, 0.3125, 0.375, 0.4375, 0.5, 0.5625, 0.625, 0.6875, 0.75, 0.8125, 0.875, 0.9375]))) FROM imp) END AS thresholds
    UNION ALL
    SELECT 'Planet_Earth_Similarity_Index' AS column_name, 13 AS ord,
           CASE WHEN (SELECT count(DISTINCT Planet_Earth_Similarity_Index) FROM imp) <= 16
                THEN (SELECT coalesce(list((v + nv) / 2 ORDER BY v), []::DOUBLE[]) FROM (SELECT v, lead(v) OVER (ORDER BY v) AS nv FROM (SELECT DISTINCT Planet_Earth_Similarity_Index AS v FROM imp)) WHERE nv IS NOT NULL)
                ELSE (SELECT list_sort(list_distinct(quantile_cont(Planet_Earth_Similarity_Index, [0.0625, 0.125, 0.1875, 0.25, 0.3125, 0.375, 0.4375, 0.5, 0.5625, 0.625, 0.6875, 0.75, 0.8125, 0.875, 0.9375]))) FROM imp) END AS thresholds
    UNION ALL
    SELECT 'Star_Magnitude' AS column_name, 14 AS ord,
           CASE WHEN (SELECT count(DISTINCT Star_Magnitude) FROM imp) <= 16
                THEN (SELECT coalesce(list((v + nv) / 2 ORDER BY v), []::DOUBLE[]) FROM (SELECT v, lead(v) OVER (ORDER BY v) AS nv FROM (SELECT DISTINCT Star_Magnitude AS v FROM imp)) WHERE nv IS NOT NULL)
                ELSE (SELECT list_sort(list_distinct(quantile_cont(Star_Magnitude, [0.0625, 0.125, 0.1875, 0.25, 0.3125, 0.375, 0.4375, 0.5, 0.5625, 0.625, 0.6875, 0.75, 0.8125, 0.875, 0.9375]))) FROM imp) END AS thresholds
    UNION ALL
    SELECT 'Star_Distance' AS column_name, 15 AS ord,
           CASE WHEN (SELECT count(DISTINCT Star_Distance) FROM imp) <= 16
                THEN (SELECT coalesce(list((v + nv) / 2 ORDER BY v), []::DOUBLE[]) FROM (SELECT v, lead(v) OVER (ORDER BY v) AS nv FROM (SELECT DISTINCT Star_Distance AS v FROM imp)) WHERE nv IS NOT NULL)
                ELSE (SELECT list_sort(list_distinct(quantile_cont(Star_Distance, [0.0625, 0.125, 0.1875, 0.25, 0.3125, 0.375, 0.4375, 0.5, 0.5625, 0.625, 0.6875, 0.75, 0.8125, 0.875, 0.9375]))) FROM imp) END AS thresholds
    UNION ALL
    SELECT 'Star_Temperature' AS column_name, 16 AS ord,
           CASE WHEN (SELECT count(DISTINCT Star_Temperature) FROM imp) <= 16
                THEN (SELECT coalesce(list((v + nv) / 2 ORDER BY v), []::DOUBLE[]) FROM (SELECT v, lead(v) OVER (ORDER BY v) AS nv FROM (SELECT DISTINCT Star_Temperature AS v FROM imp)) WHERE nv IS NOT NULL)
                ELSE (SELECT list_sort(list_distinct(quantile_cont(Star_Temperature, [0.0625, 0.125, 0.1875, 0.25, 0.3125, 0.375, 0.4375, 0.5, 0.5625, 0.625, 0.6875, 0.75, 0.8125, 0.875, 0.9375]))) FROM imp) END AS thresholds
    UNION ALL
    SELECT 'Star_Mass' AS column_name, 17 AS ord,
           CASE WHEN (SELECT count(DISTINCT Star_Mass) FROM imp) <= 16
                THEN (SELECT coalesce(list((v + nv) / 2 ORDER BY v), []::DOUBLE[]) FROM (SELECT v, lead(v) OVER (ORDER BY v) AS nv FROM (SELECT DISTINCT Star_Mass AS v FROM imp)) WHERE nv IS NOT NULL)
                ELSE (SELECT list_sort(list_distinct(quantile_cont(Star_Mass, [0.0625, 0.125, 0.1875, 0.25, 0.3125, 0.375, 0.4375, 0.5, 0.5625, 0.625, 0.6875, 0.75, 0.8125, 0.875, 0.9375]))) FROM imp) END AS thresholds
    UNION ALL
    SELECT 'Star_Radius' AS column_name, 18 AS ord,
           CASE WHEN (SELECT count(DISTINCT Star_Radius) FROM imp) <= 16
                THEN (SELECT coalesce(list((v + nv) / 2 ORDER BY v), []::DOUBLE[]) FROM (SELECT v, lead(v) OVER (ORDER BY v) AS nv FROM (SELECT DISTINCT Star_Radius AS v FROM imp)) WHERE nv IS NOT NULL)
                ELSE (SELECT list_sort(list_distinct(quantile_cont(Star_Radius, [0.0625, 0.125, 0.1875, 0.25, 0.3125, 0.375, 0.4375, 0.5, 0.5625, 0.625, 0.6875, 0.75, 0.8125, 0.875, 0.9375]))) FROM imp) END AS thresholds
    UNION ALL
    SELECT 'Star_Luminosity' AS column_name, 19 AS ord,
           CASE WHEN (SELECT count(DISTINCT Star_Luminosity) FROM imp) <= 16
                THEN (SELECT coalesce(list((v + nv) / 2 ORDER BY v), []::DOUBLE[]) FROM (SELECT v, lead(v) OVER (ORDER BY v) AS nv FROM (SELECT DISTINCT Star_Luminosity AS v FROM imp)) WHERE nv IS NOT NULL)
                ELSE (SELECT list_sort(list_distinct(quantile_cont(Star_Luminosity, [0.0625, 0.125, 0.1875, 0.25, 0.3125, 0.375, 0.4375, 0.5, 0.5625, 0.625, 0.6875, 0.75, 0.8125, 0.875, 0.9375]))) FROM imp) END AS thresholds
    UNION ALL
    SELECT 'Star_Snow_Line' AS column_name, 20 AS ord,
           CASE WHEN (SELECT count(DISTINCT Star_Snow_Line) FROM imp) <= 16
                THEN (SELECT coalesce(list((v + nv) / 2 ORDER BY v), []::DOUBLE[]) FROM (SELECT v, lead(v) OVER (ORDER BY v) AS nv FROM (SELECT DISTINCT Star_Snow_Line AS v FROM imp)) WHERE nv IS NOT NULL)
                ELSE (SELECT list_sort(list_distinct(quantile_cont(Star_Snow_Line, [0.0625, 0.125, 0.1875, 0.25, 0.3125, 0.375, 0.4375, 0.5, 0.5625, 0.625, 0.6875, 0.75, 0.8125, 0.875, 0.9375]))) FROM imp) END AS thresholds
),
binned AS (
    SELECT 0 AS f, len(list_filter((SELECT thresholds FROM q16 WHERE ord = 0), lambda x: x < Planet_Mass)) AS bin, 2 * label - 1 AS y FROM imp
    UNION ALL
    SELECT 1 AS f, len(list_filter((SELECT thresholds FROM q16 WHERE ord = 1), lambda x: x < Planet_Radius)) AS bin, 2 * label - 1 AS y FROM imp
    UNION ALL
    SELECT 2 AS f, len(list_filter((SELECT thresholds FROM q16 WHERE ord = 2), lambda x: x < Planet_Period)) AS bin, 2 * label - 1 AS y FROM imp
    UNION ALL
    SELECT 3 AS f, len(list_filter((SELECT thresholds FROM q16 WHERE ord = 3), lambda x: x < Planet_Semimajor_Axis)) AS bin, 2 * label - 1 AS y FROM imp
    UNION ALL
    SELECT 4 AS f, len(list_filter((SELECT thresholds FROM q16 WHERE ord = 4), lambda x: x < Planet_Gravity)) AS bin, 2 * label - 1 AS y FROM imp
    UNION ALL
    SELECT 5 AS f, len(list_filter((SELECT thresholds FROM q16 WHERE ord = 5), lambda x: x < Planet_Density)) AS bin, 2 * label - 1 AS y FROM imp
    UNION ALL
    SELECT 6 AS f, len(list_filter((SELECT thresholds FROM q16 WHERE ord = 6), lambda x: x < Planet_Hill_Sphere)) AS bin, 2 * label - 1 AS y FROM imp
    UNION ALL
    SELECT 7 AS f, len(list_filter((SELECT thresholds FROM q16 WHERE ord = 7), lambda x: x < Planet_Distance)) AS bin, 2 * label - 1 AS y FROM imp
    UNION ALL
    SELECT 8 AS f, len(list_filter((SELECT thresholds FROM q16 WHERE ord = 8), lambda x: x < Planet_Periastron)) AS bin, 2 * label - 1 AS y FROM imp
    UNION ALL
    SELECT 9 AS f, len(list_filter((SELECT thresholds FROM q16 WHERE ord = 9), lambda x: x < Planet_Apastron)) AS bin, 2 * label - 1 AS y FROM imp
    UNION ALL
    SELECT 10 AS f, len(list_filter((SELECT thresholds FROM q16 WHERE ord = 10), lambda x: x < Planet_Flux)) AS bin, 2 * label - 1 AS y FROM imp
    UNION ALL
    SELECT 11 AS f, len(list_filter((SELECT thresholds FROM q16 WHERE ord = 11), lambda x: x < Planet_Equilibrium_Temperature)) AS bin, 2 * label - 1 AS y FROM imp
    UNION ALL
    SELECT 12 AS f, len(list_filter((SELECT thresholds FROM q16 WHERE ord = 12), lambda x: x < Planet_Surface_Temperature)) AS bin, 2 * label - 1 AS y FROM imp
    UNION ALL
    SELECT 13 AS f, len(list_filter((SELECT thresholds FROM q16 WHERE ord = 13), lambda x: x < Planet_Earth_Similarity_Index)) AS bin, 2 * label - 1 AS y FROM imp
    UNION ALL
    SELECT 14 AS f, len(list_filter((SELECT thresholds FROM q16 WHERE ord = 14), lambda x: x < Star_Magnitude)) AS bin, 2 * label - 1 AS y FROM imp
    UNION ALL
    SELECT 15 AS f, len(list_filter((SELECT thresholds FROM q16 WHERE ord = 15), lambda x: x < Star_Distance)) AS bin, 2 * label - 1 AS y FROM imp
    UNION ALL
    SELECT 16 AS f, len(list_filter((SELECT thresholds FROM q16 WHERE ord = 16), lambda x: x < Star_Temperature)) AS bin, 2 * label - 1 AS y FROM imp
    UNION ALL
    SELECT 17 AS f, len(list_filter((SELECT thresholds FROM q16 WHERE ord = 17), lambda x: x < Star_Mass)) AS bin, 2 * label - 1 AS y FROM imp
    UNION ALL
    SELECT 18 AS f, len(list_filter((SELECT thresholds FROM q16 WHERE ord = 18), lambda x: x < Star_Radius)) AS bin, 2 * label - 1 AS y FROM imp
    UNION ALL
    SELECT 19 AS f, len(list_filter((SELECT thresholds FROM q16 WHERE ord = 19), lambda x: x < Star_Luminosity)) AS bin, 2 * label - 1 AS y FROM imp
    UNION ALL
    SELECT 20 AS f, len(list_filter((SELECT thresholds FROM q16 WHERE ord = 20), lambda x: x < Star_Snow_Line)) AS bin, 2 * label - 1 AS y FROM imp
),
per_bin AS (SELECT f, bin, count(*) AS n, sum(y) AS s FROM binned GROUP BY f, bin),
tot AS (SELECT f, sum(n) AS n_all, sum(s) AS s_all FROM per_bin GROUP BY f),
cuts AS (SELECT q.ord AS f, CAST(c.i - 1 AS INTEGER) AS cut, q.thresholds[c.i] AS threshold
         FROM q16 q, LATERAL (SELECT unnest(range(1, len(q.thresholds) + 1)) AS i) c),
sides AS (
    SELECT c.f, c.cut, c.threshold, coalesce(sum(p.n), 0) AS nL, coalesce(sum(p.s), 0) AS sL
    FROM cuts c LEFT JOIN per_bin p ON p.f = c.f AND p.bin <= c.cut
    GROUP BY c.f, c.cut, c.threshold
),
cand AS (
    SELECT s.f, s.cut, s.threshold, s.nL, s.sL, t.n_all - s.nL AS nR, t.s_all - s.sL AS sR
    FROM sides s JOIN tot t USING (f)
    WHERE s.nL >= 20 AND t.n_all - s.nL >= 20
)
SELECT (SELECT column_name FROM q16 WHERE ord = f) AS feature, cut AS max_left_bin, threshold,
       sL / nL AS left_value, sR / nR AS right_value, nL AS left_rows, nR AS right_rows
FROM cand
ORDER BY sL * sL / nL + sR * sR / nR DESC, f, cut
LIMIT 1
