-- One row per record of a CSV file and name in that file's header.
WITH lines AS (
    SELECT entity, file_name, landed_at, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS texts FROM landing_files WHERE file_name ILIKE '%.csv')
), parsed AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: nullif(IF(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
    ) AS cells
    FROM lines
), headers AS (
    SELECT file_name, unnest(cells) AS column_name, generate_subscripts(cells, 1) AS place FROM parsed WHERE line_no = 1
)
SELECT entity, file_name, landed_at, line_no, column_name, cells[place] AS cell
FROM parsed JOIN headers USING (file_name)
WHERE line_no > 1 AND trim(line) <> ''
