WITH m AS (
SELECT 'habitable_planets' AS source, 'Planet_Name' AS column_name, count(*) AS rows, count(*) - count(Planet_Name) AS null_rows, 0 AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Planet_Detection_Method' AS column_name, count(*) AS rows, count(*) - count(Planet_Detection_Method) AS null_rows, 0 AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Planet_Mass' AS column_name, count(*) AS rows, count(*) - count(Planet_Mass) AS null_rows, count_if(lower(CAST(Planet_Mass AS VARCHAR)) LIKE '%nan') AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Planet_Radius' AS column_name, count(*) AS rows, count(*) - count(Planet_Radius) AS null_rows, count_if(lower(CAST(Planet_Radius AS VARCHAR)) LIKE '%nan') AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Planet_Period' AS column_name, count(*) AS rows, count(*) - count(Planet_Period) AS null_rows, count_if(lower(CAST(Planet_Period AS VARCHAR)) LIKE '%nan') AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Planet_Semimajor_Axis' AS column_name, count(*) AS rows, count(*) - count(Planet_Semimajor_Axis) AS null_rows, count_if(lower(CAST(Planet_Semimajor_Axis AS VARCHAR)) LIKE '%nan') AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Planet_Gravity' AS column_name, count(*) AS rows, count(*) - count(Planet_Gravity) AS null_rows, count_if(lower(CAST(Planet_Gravity AS VARCHAR)) LIKE '%nan') AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Planet_Density' AS column_name, count(*) AS rows, count(*) - count(Planet_Density) AS null_rows, count_if(lower(CAST(Planet_Density AS VARCHAR)) LIKE '%nan') AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Planet_Hill_Sphere' AS column_name, count(*) AS rows, count(*) - count(Planet_Hill_Sphere) AS null_rows, count_if(lower(CAST(Planet_Hill_Sphere AS VARCHAR)) LIKE '%nan') AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Planet_Distance' AS column_name, count(*) AS rows, count(*) - count(Planet_Distance) AS null_rows, count_if(lower(CAST(Planet_Distance AS VARCHAR)) LIKE '%nan') AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Planet_Periastron' AS column_name, count(*) AS rows, count(*) - count(Planet_Periastron) AS null_rows, count_if(lower(CAST(Planet_Periastron AS VARCHAR)) LIKE '%nan') AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Planet_Apastron' AS column_name, count(*) AS rows, count(*) - count(Planet_Apastron) AS null_rows, count_if(lower(CAST(Planet_Apastron AS VARCHAR)) LIKE '%nan') AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Planet_Flux' AS column_name, count(*) AS rows, count(*) - count(Planet_Flux) AS null_rows, count_if(lower(CAST(Planet_Flux AS VARCHAR)) LIKE '%nan') AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Planet_Equilibrium_Temperature' AS column_name, count(*) AS rows, count(*) - count(Planet_Equilibrium_Temperature) AS null_rows, count_if(lower(CAST(Planet_Equilibrium_Temperature AS VARCHAR)) LIKE '%nan') AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Planet_Surface_Temperature' AS column_name, count(*) AS rows, count(*) - count(Planet_Surface_Temperature) AS null_rows, count_if(lower(CAST(Planet_Surface_Temperature AS VARCHAR)) LIKE '%nan') AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Planet_Type' AS column_name, count(*) AS rows, count(*) - count(Planet_Type) AS null_rows, 0 AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Planet_Habitability_Zone_Location' AS column_name, count(*) AS rows, count(*) - count(Planet_Habitability_Zone_Location) AS null_rows, 0 AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Planet_Temperature_Type' AS column_name, count(*) AS rows, count(*) - count(Planet_Temperature_Type) AS null_rows, 0 AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Planet_Habitability' AS column_name, count(*) AS rows, count(*) - count(Planet_Habitability) AS null_rows, 0 AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Planet_Earth_Similarity_Index' AS column_name, count(*) AS rows, count(*) - count(Planet_Earth_Similarity_Index) AS null_rows, count_if(lower(CAST(Planet_Earth_Similarity_Index AS VARCHAR)) LIKE '%nan') AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Star_Name' AS column_name, count(*) AS rows, count(*) - count(Star_Name) AS null_rows, 0 AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Star_Magnitude' AS column_name, count(*) AS rows, count(*) - count(Star_Magnitude) AS null_rows, count_if(lower(CAST(Star_Magnitude AS VARCHAR)) LIKE '%nan') AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Star_Distance' AS column_name, count(*) AS rows, count(*) - count(Star_Distance) AS null_rows, count_if(lower(CAST(Star_Distance AS VARCHAR)) LIKE '%nan') AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Star_Temperature' AS column_name, count(*) AS rows, count(*) - count(Star_Temperature) AS null_rows, count_if(lower(CAST(Star_Temperature AS VARCHAR)) LIKE '%nan') AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Star_Mass' AS column_name, count(*) AS rows, count(*) - count(Star_Mass) AS null_rows, count_if(lower(CAST(Star_Mass AS VARCHAR)) LIKE '%nan') AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Star_Radius' AS column_name, count(*) AS rows, count(*) - count(Star_Radius) AS null_rows, count_if(lower(CAST(Star_Radius AS VARCHAR)) LIKE '%nan') AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Star_Temperature_Type' AS column_name, count(*) AS rows, count(*) - count(Star_Temperature_Type) AS null_rows, 0 AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Star_Luminosity' AS column_name, count(*) AS rows, count(*) - count(Star_Luminosity) AS null_rows, count_if(lower(CAST(Star_Luminosity AS VARCHAR)) LIKE '%nan') AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'habitable_planets' AS source, 'Star_Snow_Line' AS column_name, count(*) AS rows, count(*) - count(Star_Snow_Line) AS null_rows, count_if(lower(CAST(Star_Snow_Line AS VARCHAR)) LIKE '%nan') AS nan_rows FROM habitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Planet_Name' AS column_name, count(*) AS rows, count(*) - count(Planet_Name) AS null_rows, 0 AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Planet_Detection_Method' AS column_name, count(*) AS rows, count(*) - count(Planet_Detection_Method) AS null_rows, 0 AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Planet_Mass' AS column_name, count(*) AS rows, count(*) - count(Planet_Mass) AS null_rows, count_if(lower(CAST(Planet_Mass AS VARCHAR)) LIKE '%nan') AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Planet_Radius' AS column_name, count(*) AS rows, count(*) - count(Planet_Radius) AS null_rows, count_if(lower(CAST(Planet_Radius AS VARCHAR)) LIKE '%nan') AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Planet_Period' AS column_name, count(*) AS rows, count(*) - count(Planet_Period) AS null_rows, count_if(lower(CAST(Planet_Period AS VARCHAR)) LIKE '%nan') AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Planet_Semimajor_Axis' AS column_name, count(*) AS rows, count(*) - count(Planet_Semimajor_Axis) AS null_rows, count_if(lower(CAST(Planet_Semimajor_Axis AS VARCHAR)) LIKE '%nan') AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Planet_Gravity' AS column_name, count(*) AS rows, count(*) - count(Planet_Gravity) AS null_rows, count_if(lower(CAST(Planet_Gravity AS VARCHAR)) LIKE '%nan') AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Planet_Density' AS column_name, count(*) AS rows, count(*) - count(Planet_Density) AS null_rows, count_if(lower(CAST(Planet_Density AS VARCHAR)) LIKE '%nan') AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Planet_Hill_Sphere' AS column_name, count(*) AS rows, count(*) - count(Planet_Hill_Sphere) AS null_rows, count_if(lower(CAST(Planet_Hill_Sphere AS VARCHAR)) LIKE '%nan') AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Planet_Distance' AS column_name, count(*) AS rows, count(*) - count(Planet_Distance) AS null_rows, count_if(lower(CAST(Planet_Distance AS VARCHAR)) LIKE '%nan') AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Planet_Periastron' AS column_name, count(*) AS rows, count(*) - count(Planet_Periastron) AS null_rows, count_if(lower(CAST(Planet_Periastron AS VARCHAR)) LIKE '%nan') AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Planet_Apastron' AS column_name, count(*) AS rows, count(*) - count(Planet_Apastron) AS null_rows, count_if(lower(CAST(Planet_Apastron AS VARCHAR)) LIKE '%nan') AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Planet_Flux' AS column_name, count(*) AS rows, count(*) - count(Planet_Flux) AS null_rows, count_if(lower(CAST(Planet_Flux AS VARCHAR)) LIKE '%nan') AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Planet_Equilibrium_Temperature' AS column_name, count(*) AS rows, count(*) - count(Planet_Equilibrium_Temperature) AS null_rows, count_if(lower(CAST(Planet_Equilibrium_Temperature AS VARCHAR)) LIKE '%nan') AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Planet_Surface_Temperature' AS column_name, count(*) AS rows, count(*) - count(Planet_Surface_Temperature) AS null_rows, count_if(lower(CAST(Planet_Surface_Temperature AS VARCHAR)) LIKE '%nan') AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Planet_Type' AS column_name, count(*) AS rows, count(*) - count(Planet_Type) AS null_rows, 0 AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Planet_Habitability_Zone_Location' AS column_name, count(*) AS rows, count(*) - count(Planet_Habitability_Zone_Location) AS null_rows, 0 AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Planet_Temperature_Type' AS column_name, count(*) AS rows, count(*) - count(Planet_Temperature_Type) AS null_rows, 0 AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Planet_Habitability' AS column_name, count(*) AS rows, count(*) - count(Planet_Habitability) AS null_rows, 0 AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Planet_Earth_Similarity_Index' AS column_name, count(*) AS rows, count(*) - count(Planet_Earth_Similarity_Index) AS null_rows, count_if(lower(CAST(Planet_Earth_Similarity_Index AS VARCHAR)) LIKE '%nan') AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Star_Name' AS column_name, count(*) AS rows, count(*) - count(Star_Name) AS null_rows, 0 AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Star_Magnitude' AS column_name, count(*) AS rows, count(*) - count(Star_Magnitude) AS null_rows, count_if(lower(CAST(Star_Magnitude AS VARCHAR)) LIKE '%nan') AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Star_Distance' AS column_name, count(*) AS rows, count(*) - count(Star_Distance) AS null_rows, count_if(lower(CAST(Star_Distance AS VARCHAR)) LIKE '%nan') AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Star_Temperature' AS column_name, count(*) AS rows, count(*) - count(Star_Temperature) AS null_rows, count_if(lower(CAST(Star_Temperature AS VARCHAR)) LIKE '%nan') AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Star_Mass' AS column_name, count(*) AS rows, count(*) - count(Star_Mass) AS null_rows, count_if(lower(CAST(Star_Mass AS VARCHAR)) LIKE '%nan') AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Star_Radius' AS column_name, count(*) AS rows, count(*) - count(Star_Radius) AS null_rows, count_if(lower(CAST(Star_Radius AS VARCHAR)) LIKE '%nan') AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Star_Temperature_Type' AS column_name, count(*) AS rows, count(*) - count(Star_Temperature_Type) AS null_rows, 0 AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Star_Luminosity' AS column_name, count(*) AS rows, count(*) - count(Star_Luminosity) AS null_rows, count_if(lower(CAST(Star_Luminosity AS VARCHAR)) LIKE '%nan') AS nan_rows FROM unhabitable_planets
UNION ALL
SELECT 'unhabitable_planets' AS source, 'Star_Snow_Line' AS column_name, count(*) AS rows, count(*) - count(Star_Snow_Line) AS null_rows, count_if(lower(CAST(Star_Snow_Line AS VARCHAR)) LIKE '%nan') AS nan_rows FROM unhabitable_planets
)
SELECT source, column_name, rows, null_rows, nan_rows, null_rows + nan_rows AS missing_rows FROM m
