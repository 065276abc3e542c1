SELECT file_name, count(line_no) AS records, count(line_no) - count(reason) AS valid_records,
       count(reason) AS invalid_records, coalesce(sum(net_revenue) FILTER (reason IS NULL), 0) AS revenue
FROM (SELECT DISTINCT file_name FROM export_lines) LEFT JOIN export_records USING (file_name)
GROUP BY file_name
