WITH headers AS (
    SELECT source_file, string_split(line, ',') AS header FROM catalog_csv_lines WHERE line_no = 1
),
hcols AS (
    SELECT source_file, generate_subscripts(header, 1) AS pos, unnest(header) AS column_name FROM headers
),
cells AS (
    SELECT l.source_file, generate_subscripts(string_split(l.line, ','), 1) AS pos, unnest(string_split(l.line, ',')) AS cell
    FROM catalog_csv_lines l WHERE l.line_no > 1 AND l.line <> ''
),
agg AS (
    SELECT source_file, pos, count(*) AS present_cells,
           bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) AS all_int,
           bool_and(regexp_full_match(cell, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS all_dec
    FROM cells WHERE cell NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null')
    GROUP BY source_file, pos
)
SELECT h.source_file, h.column_name,
       CASE WHEN coalesce(a.present_cells, 0) = 0 THEN 'double' WHEN a.all_int THEN 'bigint'
            WHEN a.all_dec THEN 'double' ELSE 'string' END AS inferred_type,
       coalesce(a.present_cells, 0) AS present_cells
FROM hcols h LEFT JOIN agg a USING (source_file, pos)
