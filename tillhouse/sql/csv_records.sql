-- One row per record of a CSV file, with its cells by header name.
SELECT entity, file_name, landed_at, line_no, map_from_entries(list((column_name, cell))) AS cells
FROM csv_cells
GROUP BY ALL
