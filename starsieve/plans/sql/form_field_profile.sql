WITH firsts AS (
    SELECT * FROM candidate_forms
    QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY received_at) = 1
),
p AS (
SELECT 'Planet_Mass' AS field, count(*) AS submissions, count_if((Planet_Mass IS NULL OR Planet_Mass = '' OR lower(trim(Planet_Mass, ' ' || chr(9))) IN ('nan', '+nan', '-nan'))) AS missing, count_if((NOT (Planet_Mass IS NULL OR Planet_Mass = '' OR lower(trim(Planet_Mass, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Mass, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Mass, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)))) AS bad, count(CASE WHEN NOT (Planet_Mass IS NULL OR Planet_Mass = '' OR lower(trim(Planet_Mass, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Mass, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Mass, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Mass, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END) AS parsed FROM firsts
UNION ALL
SELECT 'Planet_Radius' AS field, count(*) AS submissions, count_if((Planet_Radius IS NULL OR Planet_Radius = '' OR lower(trim(Planet_Radius, ' ' || chr(9))) IN ('nan', '+nan', '-nan'))) AS missing, count_if((NOT (Planet_Radius IS NULL OR Planet_Radius = '' OR lower(trim(Planet_Radius, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Radius, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Radius, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)))) AS bad, count(CASE WHEN NOT (Planet_Radius IS NULL OR Planet_Radius = '' OR lower(trim(Planet_Radius, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Radius, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Radius, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Radius, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END) AS parsed FROM firsts
UNION ALL
SELECT 'Planet_Period' AS field, count(*) AS submissions, count_if((Planet_Period IS NULL OR Planet_Period = '' OR lower(trim(Planet_Period, ' ' || chr(9))) IN ('nan', '+nan', '-nan'))) AS missing, count_if((NOT (Planet_Period IS NULL OR Planet_Period = '' OR lower(trim(Planet_Period, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Period, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Period, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)))) AS bad, count(CASE WHEN NOT (Planet_Period IS NULL OR Planet_Period = '' OR lower(trim(Planet_Period, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Period, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Period, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Period, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END) AS parsed FROM firsts
UNION ALL
SELECT 'Planet_Semimajor_Axis' AS field, count(*) AS submissions, count_if((Planet_Semimajor_Axis IS NULL OR Planet_Semimajor_Axis = '' OR lower(trim(Planet_Semimajor_Axis, ' ' || chr(9))) IN ('nan', '+nan', '-nan'))) AS missing, count_if((NOT (Planet_Semimajor_Axis IS NULL OR Planet_Semimajor_Axis = '' OR lower(trim(Planet_Semimajor_Axis, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Semimajor_Axis, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Semimajor_Axis, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)))) AS bad, count(CASE WHEN NOT (Planet_Semimajor_Axis IS NULL OR Planet_Semimajor_Axis = '' OR lower(trim(Planet_Semimajor_Axis, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Semimajor_Axis, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Semimajor_Axis, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Semimajor_Axis, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END) AS parsed FROM firsts
UNION ALL
SELECT 'Planet_Gravity' AS field, count(*) AS submissions, count_if((Planet_Gravity IS NULL OR Planet_Gravity = '' OR lower(trim(Planet_Gravity, ' ' || chr(9))) IN ('nan', '+nan', '-nan'))) AS missing, count_if((NOT (Planet_Gravity IS NULL OR Planet_Gravity = '' OR lower(trim(Planet_Gravity, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Gravity, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Gravity, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)))) AS bad, count(CASE WHEN NOT (Planet_Gravity IS NULL OR Planet_Gravity = '' OR lower(trim(Planet_Gravity, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Gravity, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Gravity, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Gravity, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END) AS parsed FROM firsts
UNION ALL
SELECT 'Planet_Density' AS field, count(*) AS submissions, count_if((Planet_Density IS NULL OR Planet_Density = '' OR lower(trim(Planet_Density, ' ' || chr(9))) IN ('nan', '+nan', '-nan'))) AS missing, count_if((NOT (Planet_Density IS NULL OR Planet_Density = '' OR lower(trim(Planet_Density, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Density, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Density, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)))) AS bad, count(CASE WHEN NOT (Planet_Density IS NULL OR Planet_Density = '' OR lower(trim(Planet_Density, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Density, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Density, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Density, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END) AS parsed FROM firsts
UNION ALL
SELECT 'Planet_Hill_Sphere' AS field, count(*) AS submissions, count_if((Planet_Hill_Sphere IS NULL OR Planet_Hill_Sphere = '' OR lower(trim(Planet_Hill_Sphere, ' ' || chr(9))) IN ('nan', '+nan', '-nan'))) AS missing, count_if((NOT (Planet_Hill_Sphere IS NULL OR Planet_Hill_Sphere = '' OR lower(trim(Planet_Hill_Sphere, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Hill_Sphere, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Hill_Sphere, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)))) AS bad, count(CASE WHEN NOT (Planet_Hill_Sphere IS NULL OR Planet_Hill_Sphere = '' OR lower(trim(Planet_Hill_Sphere, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Hill_Sphere, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Hill_Sphere, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Hill_Sphere, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END) AS parsed FROM firsts
UNION ALL
SELECT 'Planet_Distance' AS field, count(*) AS submissions, count_if((Planet_Distance IS NULL OR Planet_Distance = '' OR lower(trim(Planet_Distance, ' ' || chr(9))) IN ('nan', '+nan', '-nan'))) AS missing, count_if((NOT (Planet_Distance IS NULL OR Planet_Distance = '' OR lower(trim(Planet_Distance, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Distance, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Distance, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)))) AS bad, count(CASE WHEN NOT (Planet_Distance IS NULL OR Planet_Distance = '' OR lower(trim(Planet_Distance, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Distance, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Distance, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Distance, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END) AS parsed FROM firsts
UNION ALL
SELECT 'Planet_Periastron' AS field, count(*) AS submissions, count_if((Planet_Periastron IS NULL OR Planet_Periastron = '' OR lower(trim(Planet_Periastron, ' ' || chr(9))) IN ('nan', '+nan', '-nan'))) AS missing, count_if((NOT (Planet_Periastron IS NULL OR Planet_Periastron = '' OR lower(trim(Planet_Periastron, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Periastron, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Periastron, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)))) AS bad, count(CASE WHEN NOT (Planet_Periastron IS NULL OR Planet_Periastron = '' OR lower(trim(Planet_Periastron, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Periastron, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Periastron, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Periastron, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END) AS parsed FROM firsts
UNION ALL
SELECT 'Planet_Apastron' AS field, count(*) AS submissions, count_if((Planet_Apastron IS NULL OR Planet_Apastron = '' OR lower(trim(Planet_Apastron, ' ' || chr(9))) IN ('nan', '+nan', '-nan'))) AS missing, count_if((NOT (Planet_Apastron IS NULL OR Planet_Apastron = '' OR lower(trim(Planet_Apastron, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Apastron, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Apastron, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)))) AS bad, count(CASE WHEN NOT (Planet_Apastron IS NULL OR Planet_Apastron = '' OR lower(trim(Planet_Apastron, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Apastron, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Apastron, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Apastron, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END) AS parsed FROM firsts
UNION ALL
SELECT 'Planet_Flux' AS field, count(*) AS submissions, count_if((Planet_Flux IS NULL OR Planet_Flux = '' OR lower(trim(Planet_Flux, ' ' || chr(9))) IN ('nan', '+nan', '-nan'))) AS missing, count_if((NOT (Planet_Flux IS NULL OR Planet_Flux = '' OR lower(trim(Planet_Flux, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Flux, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Flux, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)))) AS bad, count(CASE WHEN NOT (Planet_Flux IS NULL OR Planet_Flux = '' OR lower(trim(Planet_Flux, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Flux, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Flux, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Flux, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END) AS parsed FROM firsts
UNION ALL
SELECT 'Planet_Equilibrium_Temperature' AS field, count(*) AS submissions, count_if((Planet_Equilibrium_Temperature IS NULL OR Planet_Equilibrium_Temperature = '' OR lower(trim(Planet_Equilibrium_Temperature, ' ' || chr(9))) IN ('nan', '+nan', '-nan'))) AS missing, count_if((NOT (Planet_Equilibrium_Temperature IS NULL OR Planet_Equilibrium_Temperature = '' OR lower(trim(Planet_Equilibrium_Temperature, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Equilibrium_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Equilibrium_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)))) AS bad, count(CASE WHEN NOT (Planet_Equilibrium_Temperature IS NULL OR Planet_Equilibrium_Temperature = '' OR lower(trim(Planet_Equilibrium_Temperature, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Equilibrium_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Equilibrium_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Equilibrium_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END) AS parsed FROM firsts
UNION ALL
SELECT 'Planet_Surface_Temperature' AS field, count(*) AS submissions, count_if((Planet_Surface_Temperature IS NULL OR Planet_Surface_Temperature = '' OR lower(trim(Planet_Surface_Temperature, ' ' || chr(9))) IN ('nan', '+nan', '-nan'))) AS missing, count_if((NOT (Planet_Surface_Temperature IS NULL OR Planet_Surface_Temperature = '' OR lower(trim(Planet_Surface_Temperature, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Surface_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Surface_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)))) AS bad, count(CASE WHEN NOT (Planet_Surface_Temperature IS NULL OR Planet_Surface_Temperature = '' OR lower(trim(Planet_Surface_Temperature, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Surface_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Surface_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Surface_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END) AS parsed FROM firsts
UNION ALL
SELECT 'Planet_Habitability_Zone_Location' AS field, count(*) AS submissions, count_if((Planet_Habitability_Zone_Location IS NULL OR Planet_Habitability_Zone_Location = '' OR lower(trim(Planet_Habitability_Zone_Location, ' ' || chr(9))) IN ('nan', '+nan', '-nan'))) AS missing, count_if((NOT (Planet_Habitability_Zone_Location IS NULL OR Planet_Habitability_Zone_Location = '' OR lower(trim(Planet_Habitability_Zone_Location, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Habitability_Zone_Location, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Habitability_Zone_Location, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)))) AS bad, count(CASE WHEN NOT (Planet_Habitability_Zone_Location IS NULL OR Planet_Habitability_Zone_Location = '' OR lower(trim(Planet_Habitability_Zone_Location, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Habitability_Zone_Location, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Habitability_Zone_Location, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Habitability_Zone_Location, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END) AS parsed FROM firsts
UNION ALL
SELECT 'Planet_Earth_Similarity_Index' AS field, count(*) AS submissions, count_if((Planet_Earth_Similarity_Index IS NULL OR Planet_Earth_Similarity_Index = '' OR lower(trim(Planet_Earth_Similarity_Index, ' ' || chr(9))) IN ('nan', '+nan', '-nan'))) AS missing, count_if((NOT (Planet_Earth_Similarity_Index IS NULL OR Planet_Earth_Similarity_Index = '' OR lower(trim(Planet_Earth_Similarity_Index, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Earth_Similarity_Index, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Earth_Similarity_Index, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)))) AS bad, count(CASE WHEN NOT (Planet_Earth_Similarity_Index IS NULL OR Planet_Earth_Similarity_Index = '' OR lower(trim(Planet_Earth_Similarity_Index, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Planet_Earth_Similarity_Index, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Earth_Similarity_Index, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Planet_Earth_Similarity_Index, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END) AS parsed FROM firsts
UNION ALL
SELECT 'Star_Magnitude' AS field, count(*) AS submissions, count_if((Star_Magnitude IS NULL OR Star_Magnitude = '' OR lower(trim(Star_Magnitude, ' ' || chr(9))) IN ('nan', '+nan', '-nan'))) AS missing, count_if((NOT (Star_Magnitude IS NULL OR Star_Magnitude = '' OR lower(trim(Star_Magnitude, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Magnitude, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Magnitude, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)))) AS bad, count(CASE WHEN NOT (Star_Magnitude IS NULL OR Star_Magnitude = '' OR lower(trim(Star_Magnitude, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Magnitude, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Magnitude, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Star_Magnitude, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END) AS parsed FROM firsts
UNION ALL
SELECT 'Star_Distance' AS field, count(*) AS submissions, count_if((Star_Distance IS NULL OR Star_Distance = '' OR lower(trim(Star_Distance, ' ' || chr(9))) IN ('nan', '+nan', '-nan'))) AS missing, count_if((NOT (Star_Distance IS NULL OR Star_Distance = '' OR lower(trim(Star_Distance, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Distance, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Distance, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)))) AS bad, count(CASE WHEN NOT (Star_Distance IS NULL OR Star_Distance = '' OR lower(trim(Star_Distance, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Distance, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Distance, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Star_Distance, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END) AS parsed FROM firsts
UNION ALL
SELECT 'Star_Temperature' AS field, count(*) AS submissions, count_if((Star_Temperature IS NULL OR Star_Temperature = '' OR lower(trim(Star_Temperature, ' ' || chr(9))) IN ('nan', '+nan', '-nan'))) AS missing, count_if((NOT (Star_Temperature IS NULL OR Star_Temperature = '' OR lower(trim(Star_Temperature, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)))) AS bad, count(CASE WHEN NOT (Star_Temperature IS NULL OR Star_Temperature = '' OR lower(trim(Star_Temperature, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Star_Temperature, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END) AS parsed FROM firsts
UNION ALL
SELECT 'Star_Mass' AS field, count(*) AS submissions, count_if((Star_Mass IS NULL OR Star_Mass = '' OR lower(trim(Star_Mass, ' ' || chr(9))) IN ('nan', '+nan', '-nan'))) AS missing, count_if((NOT (Star_Mass IS NULL OR Star_Mass = '' OR lower(trim(Star_Mass, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Mass, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Mass, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)))) AS bad, count(CASE WHEN NOT (Star_Mass IS NULL OR Star_Mass = '' OR lower(trim(Star_Mass, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Mass, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Mass, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Star_Mass, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END) AS parsed FROM firsts
UNION ALL
SELECT 'Star_Radius' AS field, count(*) AS submissions, count_if((Star_Radius IS NULL OR Star_Radius = '' OR lower(trim(Star_Radius, ' ' || chr(9))) IN ('nan', '+nan', '-nan'))) AS missing, count_if((NOT (Star_Radius IS NULL OR Star_Radius = '' OR lower(trim(Star_Radius, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Radius, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Radius, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)))) AS bad, count(CASE WHEN NOT (Star_Radius IS NULL OR Star_Radius = '' OR lower(trim(Star_Radius, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Radius, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Radius, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Star_Radius, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END) AS parsed FROM firsts
UNION ALL
SELECT 'Star_Luminosity' AS field, count(*) AS submissions, count_if((Star_Luminosity IS NULL OR Star_Luminosity = '' OR lower(trim(Star_Luminosity, ' ' || chr(9))) IN ('nan', '+nan', '-nan'))) AS missing, count_if((NOT (Star_Luminosity IS NULL OR Star_Luminosity = '' OR lower(trim(Star_Luminosity, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Luminosity, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Luminosity, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)))) AS bad, count(CASE WHEN NOT (Star_Luminosity IS NULL OR Star_Luminosity = '' OR lower(trim(Star_Luminosity, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Luminosity, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Luminosity, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Star_Luminosity, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END) AS parsed FROM firsts
UNION ALL
SELECT 'Star_Snow_Line' AS field, count(*) AS submissions, count_if((Star_Snow_Line IS NULL OR Star_Snow_Line = '' OR lower(trim(Star_Snow_Line, ' ' || chr(9))) IN ('nan', '+nan', '-nan'))) AS missing, count_if((NOT (Star_Snow_Line IS NULL OR Star_Snow_Line = '' OR lower(trim(Star_Snow_Line, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND NOT (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Snow_Line, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Snow_Line, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)))) AS bad, count(CASE WHEN NOT (Star_Snow_Line IS NULL OR Star_Snow_Line = '' OR lower(trim(Star_Snow_Line, ' ' || chr(9))) IN ('nan', '+nan', '-nan')) AND (regexp_full_match(regexp_replace(regexp_replace(trim(Star_Snow_Line, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(regexp_replace(regexp_replace(trim(Star_Snow_Line, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE)), false)) THEN TRY_CAST(regexp_replace(regexp_replace(trim(Star_Snow_Line, ' ' || chr(9)), '([0-9])_([0-9])', '\1\2', 'g'), '([0-9])_([0-9])', '\1\2', 'g') AS DOUBLE) END) AS parsed FROM firsts
)
SELECT field, submissions, missing, bad, parsed, CASE WHEN submissions = 0 THEN 0.0 ELSE bad / submissions END AS bad_share FROM p
