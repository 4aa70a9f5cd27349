-- The records of a table of CSV lines, each as a map from header name to text.
WITH texts AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        if(is_header, regexp_replace(line_text, '^\x{feff}', ''), line_text) || ',' AS text
    FROM csv_lines
), split AS (
    SELECT *, CASE WHEN regexp_full_match(text, '(("([^"]|"")*"|[^",]*),)+') THEN [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, ''))
            FOR field IN regexp_extract_all(text, '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM texts
), headers AS (
    SELECT file_name, [coalesce(name, '') FOR name IN fields] AS names FROM split WHERE is_header
)
SELECT line_no, file_name, line_text, is_header, fields IS NOT NULL AS well_quoted,
    CASE WHEN list_unique(names) = len(names) AND len(fields) = len(names) THEN map(names, fields) END AS record
FROM split JOIN headers USING (file_name)
WHERE is_header OR line_text <> ''
