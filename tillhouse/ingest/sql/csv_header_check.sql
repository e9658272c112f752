WITH files AS (
    SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines, IF(lines[1] = '', [], split(lines[1], ',')) AS header
    FROM landing_files
    WHERE file_name LIKE '%.csv'
), compared AS (
    SELECT *, list_sort(list_distinct(list_filter(header, lambda name: name NOT IN expected))) AS added,
        list_sort(list_distinct(list_filter(expected, lambda name: name NOT IN header))) AS missing
    FROM (SELECT *, first(header) OVER (PARTITION BY entity ORDER BY landed_at, file_name) AS expected FROM files)
)
SELECT file_name, entity,
    CASE WHEN header = expected THEN 'same'
        WHEN added = [] AND missing = [] THEN 'reordered' ELSE 'changed' END AS verdict,
    coalesce(array_to_string(added, ','), '') AS added_columns,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    IF(header = expected, len(list_filter(lines[2:], lambda line: trim(line) <> '')), 0) AS loaded_rows
FROM compared
