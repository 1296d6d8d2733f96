SELECT files.file_name, count(lines.file_name) AS data_lines, count(lines.file_name) - count(parse_error) AS good_lines,
    count(*) FILTER (parse_error <> 'malformed_line') AS bad_value_lines,
    count(*) FILTER (parse_error = 'malformed_line') AS malformed_lines
FROM (SELECT DISTINCT file_name FROM order_csv_lines) AS files
LEFT JOIN csv_orders AS lines ON lines.file_name = files.file_name
GROUP BY ALL
