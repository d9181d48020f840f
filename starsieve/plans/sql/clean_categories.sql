SELECT submission_id, CASE WHEN Planet_Type = '' THEN NULL ELSE Planet_Type END AS Planet_Type, CASE WHEN Planet_Temperature_Type = '' THEN NULL ELSE Planet_Temperature_Type END AS Planet_Temperature_Type, CASE WHEN Star_Temperature_Type = '' THEN NULL ELSE Star_Temperature_Type END AS Star_Temperature_Type FROM candidate_forms
