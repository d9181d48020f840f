WITH stacked AS (
    SELECT 'habitable_planets' AS source, * FROM habitable_planets
    UNION ALL BY NAME
    SELECT 'unhabitable_planets' AS source, * FROM unhabitable_planets
)
SELECT source, Planet_Name, Planet_Detection_Method, Planet_Mass, Planet_Radius, Planet_Period, Planet_Semimajor_Axis, Planet_Gravity, Planet_Density, Planet_Hill_Sphere, Planet_Distance, Planet_Periastron, Planet_Apastron, Planet_Flux, Planet_Equilibrium_Temperature, Planet_Surface_Temperature, Planet_Type, Planet_Habitability_Zone_Location, Planet_Temperature_Type, Planet_Habitability, Planet_Earth_Similarity_Index, Star_Name, Star_Magnitude, Star_Distance, Star_Temperature, Star_Mass, Star_Radius, Star_Temperature_Type, Star_Luminosity, Star_Snow_Line FROM stacked
