WITH firsts AS (
    SELECT * FROM candidate_forms
    QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY received_at) = 1
),
validated AS (
    SELECT submission_id, submitted_at, received_at,
           CASE WHEN NOT (Planet_Mass IS NULL OR Planet_Mass = '' OR lower(trim(Planet_Mass, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Mass, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Mass, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Mass, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END AS Planet_Mass,
           CASE WHEN NOT (Planet_Radius IS NULL OR Planet_Radius = '' OR lower(trim(Planet_Radius, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Radius, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Radius, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Radius, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END AS Planet_Radius,
           CASE WHEN NOT (Planet_Period IS NULL OR Planet_Period = '' OR lower(trim(Planet_Period, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Period, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Period, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Period, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END AS Planet_Period,
           CASE WHEN NOT (Planet_Semimajor_Axis IS NULL OR Planet_Semimajor_Axis = '' OR lower(trim(Planet_Semimajor_Axis, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Semimajor_Axis, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Semimajor_Axis, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Semimajor_Axis, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END AS Planet_Semimajor_Axis,
           CASE WHEN NOT (Planet_Gravity IS NULL OR Planet_Gravity = '' OR lower(trim(Planet_Gravity, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Gravity, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Gravity, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Gravity, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END AS Planet_Gravity,
           CASE WHEN NOT (Planet_Density IS NULL OR Planet_Density = '' OR lower(trim(Planet_Density, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Density, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Density, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Density, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END AS Planet_Density,
           CASE WHEN NOT (Planet_Hill_Sphere IS NULL OR Planet_Hill_Sphere = '' OR lower(trim(Planet_Hill_Sphere, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Hill_Sphere, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Hill_Sphere, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Hill_Sphere, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END AS Planet_Hill_Sphere,
           CASE WHEN NOT (Planet_Distance IS NULL OR Planet_Distance = '' OR lower(trim(Planet_Distance, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Distance, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Distance, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Distance, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END AS Planet_Distance,
           CASE WHEN NOT (Planet_Periastron IS NULL OR Planet_Periastron = '' OR lower(trim(Planet_Periastron, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Periastron, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Periastron, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Periastron, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END AS Planet_Periastron,
           CASE WHEN NOT (Planet_Apastron IS NULL OR Planet_Apastron = '' OR lower(trim(Planet_Apastron, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Apastron, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Apastron, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Apastron, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END AS Planet_Apastron,
           CASE WHEN NOT (Planet_Flux IS NULL OR Planet_Flux = '' OR lower(trim(Planet_Flux, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Flux, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Flux, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Flux, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END AS Planet_Flux,
           CASE WHEN NOT (Planet_Equilibrium_Temperature IS NULL OR Planet_Equilibrium_Temperature = '' OR lower(trim(Planet_Equilibrium_Temperature, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Equilibrium_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Equilibrium_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Equilibrium_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END AS Planet_Equilibrium_Temperature,
           CASE WHEN NOT (Planet_Surface_Temperature IS NULL OR Planet_Surface_Temperature = '' OR lower(trim(Planet_Surface_Temperature, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Surface_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Surface_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Surface_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END AS Planet_Surface_Temperature,
           CASE WHEN NOT (Planet_Habitability_Zone_Location IS NULL OR Planet_Habitability_Zone_Location = '' OR lower(trim(Planet_Habitability_Zone_Location, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Habitability_Zone_Location, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Habitability_Zone_Location, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Habitability_Zone_Location, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END AS Planet_Habitability_Zone_Location,
           CASE WHEN NOT (Planet_Earth_Similarity_Index IS NULL OR Planet_Earth_Similarity_Index = '' OR lower(trim(Planet_Earth_Similarity_Index, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Earth_Similarity_Index, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Earth_Similarity_Index, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Earth_Similarity_Index, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END AS Planet_Earth_Similarity_Index,
           CASE WHEN NOT (Star_Magnitude IS NULL OR Star_Magnitude = '' OR lower(trim(Star_Magnitude, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Magnitude, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Magnitude, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Star_Magnitude, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END AS Star_Magnitude,
           CASE WHEN NOT (Star_Distance IS NULL OR Star_Distance = '' OR lower(trim(Star_Distance, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Distance, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Distance, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Star_Distance, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END AS Star_Distance,
           CASE WHEN NOT (Star_Temperature IS NULL OR Star_Temperature = '' OR lower(trim(Star_Temperature, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Star_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END AS Star_Temperature,
           CASE WHEN NOT (Star_Mass IS NULL OR Star_Mass = '' OR lower(trim(Star_Mass, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Mass, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Mass, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Star_Mass, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END AS Star_Mass,
           CASE WHEN NOT (Star_Radius IS NULL OR Star_Radius = '' OR lower(trim(Star_Radius, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Radius, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Radius, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Star_Radius, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END AS Star_Radius,
           CASE WHEN NOT (Star_Luminosity IS NULL OR Star_Luminosity = '' OR lower(trim(Star_Luminosity, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Luminosity, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Luminosity, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Star_Luminosity, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END AS Star_Luminosity,
           CASE WHEN NOT (Star_Snow_Line IS NULL OR Star_Snow_Line = '' OR lower(trim(Star_Snow_Line, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Snow_Line, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Snow_Line, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Star_Snow_Line, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END AS Star_Snow_Line,
           CASE WHEN Planet_Type = '' THEN NULL ELSE Planet_Type END AS Planet_Type,
           CASE WHEN Planet_Temperature_Type = '' THEN NULL ELSE Planet_Temperature_Type END AS Planet_Temperature_Type,
           CASE WHEN Star_Temperature_Type = '' THEN NULL ELSE Star_Temperature_Type END AS Star_Temperature_Type,
           coalesce(CASE WHEN (NOT (Planet_Mass IS NULL OR Planet_Mass = '' OR lower(trim(Planet_Mass, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Mass, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Mass, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN 'Planet_Mass' END, CASE WHEN (NOT (Planet_Radius IS NULL OR Planet_Radius = '' OR lower(trim(Planet_Radius, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Radius, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Radius, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN 'Planet_Radius' END, CASE WHEN (NOT (Planet_Period IS NULL OR Planet_Period = '' OR lower(trim(Planet_Period, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Period, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Period, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN 'Planet_Period' END, CASE WHEN (NOT (Planet_Semimajor_Axis IS NULL OR Planet_Semimajor_Axis = '' OR lower(trim(Planet_Semimajor_Axis, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Semimajor_Axis, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Semimajor_Axis, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN 'Planet_Semimajor_Axis' END, CASE WHEN (NOT (Planet_Gravity IS NULL OR Planet_Gravity = '' OR lower(trim(Planet_Gravity, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Gravity, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Gravity, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN 'Planet_Gravity' END, CASE WHEN (NOT (Planet_Density IS NULL OR Planet_Density = '' OR lower(trim(Planet_Density, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Density, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Density, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN 'Planet_Density' END, CASE WHEN (NOT (Planet_Hill_Sphere IS NULL OR Planet_Hill_Sphere = '' OR lower(trim(Planet_Hill_Sphere, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Hill_Sphere, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Hill_Sphere, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN 'Planet_Hill_Sphere' END, CASE WHEN (NOT (Planet_Distance IS NULL OR Planet_Distance = '' OR lower(trim(Planet_Distance, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Distance, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Distance, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN 'Planet_Distance' END, CASE WHEN (NOT (Planet_Periastron IS NULL OR Planet_Periastron = '' OR lower(trim(Planet_Periastron, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Periastron, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Periastron, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN 'Planet_Periastron' END, CASE WHEN (NOT (Planet_Apastron IS NULL OR Planet_Apastron = '' OR lower(trim(Planet_Apastron, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Apastron, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Apastron, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN 'Planet_Apastron' END, CASE WHEN (NOT (Planet_Flux IS NULL OR Planet_Flux = '' OR lower(trim(Planet_Flux, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Flux, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Flux, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN 'Planet_Flux' END, CASE WHEN (NOT (Planet_Equilibrium_Temperature IS NULL OR Planet_Equilibrium_Temperature = '' OR lower(trim(Planet_Equilibrium_Temperature, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Equilibrium_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Equilibrium_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN 'Planet_Equilibrium_Temperature' END, CASE WHEN (NOT (Planet_Surface_Temperature IS NULL OR Planet_Surface_Temperature = '' OR lower(trim(Planet_Surface_Temperature, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Surface_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Surface_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN 'Planet_Surface_Temperature' END, CASE WHEN (NOT (Planet_Habitability_Zone_Location IS NULL OR Planet_Habitability_Zone_Location = '' OR lower(trim(Planet_Habitability_Zone_Location, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Habitability_Zone_Location, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Habitability_Zone_Location, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN 'Planet_Habitability_Zone_Location' END, CASE WHEN (NOT (Planet_Earth_Similarity_Index IS NULL OR Planet_Earth_Similarity_Index = '' OR lower(trim(Planet_Earth_Similarity_Index, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Earth_Similarity_Index, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Earth_Similarity_Index, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN 'Planet_Earth_Similarity_Index' END, CASE WHEN (NOT (Star_Magnitude IS NULL OR Star_Magnitude = '' OR lower(trim(Star_Magnitude, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Magnitude, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Magnitude, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN 'Star_Magnitude' END, CASE WHEN (NOT (Star_Distance IS NULL OR Star_Distance = '' OR lower(trim(Star_Distance, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Distance, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Distance, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN 'Star_Distance' END, CASE WHEN (NOT (Star_Temperature IS NULL OR Star_Temperature = '' OR lower(trim(Star_Temperature, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN 'Star_Temperature' END, CASE WHEN (NOT (Star_Mass IS NULL OR Star_Mass = '' OR lower(trim(Star_Mass, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Mass, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Mass, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN 'Star_Mass' END, CASE WHEN (NOT (Star_Radius IS NULL OR Star_Radius = '' OR lower(trim(Star_Radius, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Radius, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Radius, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN 'Star_Radius' END, CASE WHEN (NOT (Star_Luminosity IS NULL OR Star_Luminosity = '' OR lower(trim(Star_Luminosity, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Luminosity, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Luminosity, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN 'Star_Luminosity' END, CASE WHEN (NOT (Star_Snow_Line IS NULL OR Star_Snow_Line = '' OR lower(trim(Star_Snow_Line, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Snow_Line, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Snow_Line, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN 'Star_Snow_Line' END) AS bad_field,
           coalesce(CASE WHEN (NOT (Planet_Mass IS NULL OR Planet_Mass = '' OR lower(trim(Planet_Mass, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Mass, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Mass, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN Planet_Mass END, CASE WHEN (NOT (Planet_Radius IS NULL OR Planet_Radius = '' OR lower(trim(Planet_Radius, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Radius, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Radius, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN Planet_Radius END, CASE WHEN (NOT (Planet_Period IS NULL OR Planet_Period = '' OR lower(trim(Planet_Period, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Period, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Period, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN Planet_Period END, CASE WHEN (NOT (Planet_Semimajor_Axis IS NULL OR Planet_Semimajor_Axis = '' OR lower(trim(Planet_Semimajor_Axis, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Semimajor_Axis, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Semimajor_Axis, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN Planet_Semimajor_Axis END, CASE WHEN (NOT (Planet_Gravity IS NULL OR Planet_Gravity = '' OR lower(trim(Planet_Gravity, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Gravity, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Gravity, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN Planet_Gravity END, CASE WHEN (NOT (Planet_Density IS NULL OR Planet_Density = '' OR lower(trim(Planet_Density, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Density, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Density, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN Planet_Density END, CASE WHEN (NOT (Planet_Hill_Sphere IS NULL OR Planet_Hill_Sphere = '' OR lower(trim(Planet_Hill_Sphere, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Hill_Sphere, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Hill_Sphere, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN Planet_Hill_Sphere END, CASE WHEN (NOT (Planet_Distance IS NULL OR Planet_Distance = '' OR lower(trim(Planet_Distance, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Distance, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Distance, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN Planet_Distance END, CASE WHEN (NOT (Planet_Periastron IS NULL OR Planet_Periastron = '' OR lower(trim(Planet_Periastron, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Periastron, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Periastron, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN Planet_Periastron END, CASE WHEN (NOT (Planet_Apastron IS NULL OR Planet_Apastron = '' OR lower(trim(Planet_Apastron, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Apastron, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Apastron, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN Planet_Apastron END, CASE WHEN (NOT (Planet_Flux IS NULL OR Planet_Flux = '' OR lower(trim(Planet_Flux, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Flux, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Flux, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN Planet_Flux END, CASE WHEN (NOT (Planet_Equilibrium_Temperature IS NULL OR Planet_Equilibrium_Temperature = '' OR lower(trim(Planet_Equilibrium_Temperature, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Equilibrium_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Equilibrium_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN Planet_Equilibrium_Temperature END, CASE WHEN (NOT (Planet_Surface_Temperature IS NULL OR Planet_Surface_Temperature = '' OR lower(trim(Planet_Surface_Temperature, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Surface_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Surface_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN Planet_Surface_Temperature END, CASE WHEN (NOT (Planet_Habitability_Zone_Location IS NULL OR Planet_Habitability_Zone_Location = '' OR lower(trim(Planet_Habitability_Zone_Location, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Habitability_Zone_Location, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Habitability_Zone_Location, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN Planet_Habitability_Zone_Location END, CASE WHEN (NOT (Planet_Earth_Similarity_Index IS NULL OR Planet_Earth_Similarity_Index = '' OR lower(trim(Planet_Earth_Similarity_Index, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Earth_Similarity_Index, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Earth_Similarity_Index, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN Planet_Earth_Similarity_Index END, CASE WHEN (NOT (Star_Magnitude IS NULL OR Star_Magnitude = '' OR lower(trim(Star_Magnitude, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Magnitude, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Magnitude, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN Star_Magnitude END, CASE WHEN (NOT (Star_Distance IS NULL OR Star_Distance = '' OR lower(trim(Star_Distance, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Distance, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Distance, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN Star_Distance END, CASE WHEN (NOT (Star_Temperature IS NULL OR Star_Temperature = '' OR lower(trim(Star_Temperature, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN Star_Temperature END, CASE WHEN (NOT (Star_Mass IS NULL OR Star_Mass = '' OR lower(trim(Star_Mass, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Mass, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Mass, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN Star_Mass END, CASE WHEN (NOT (Star_Radius IS NULL OR Star_Radius = '' OR lower(trim(Star_Radius, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Radius, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Radius, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN Star_Radius END, CASE WHEN (NOT (Star_Luminosity IS NULL OR Star_Luminosity = '' OR lower(trim(Star_Luminosity, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Luminosity, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Luminosity, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN Star_Luminosity END, CASE WHEN (NOT (Star_Snow_Line IS NULL OR Star_Snow_Line = '' OR lower(trim(Star_Snow_Line, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Snow_Line, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Snow_Line, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false))) THEN Star_Snow_Line END) AS bad_value
    FROM firsts
)
SELECT * EXCLUDE (bad_field, bad_value) FROM validated WHERE bad_field IS NULL
