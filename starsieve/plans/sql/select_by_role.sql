SELECT column_name, ordinal,
       coalesce(role, CASE WHEN source_type IN ('double', 'bigint') THEN 'numeric' ELSE 'other' END) AS role
FROM field_roles
