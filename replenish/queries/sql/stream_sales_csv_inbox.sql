SELECT file_name,
    count(line_no) - count(reason) AS n_valid,
    count(reason) AS n_rejected,
    coalesce(sum(units_sold) FILTER (reason IS NULL), 0)::BIGINT AS total_units,
    max(date) FILTER (reason IS NULL) AS last_date
FROM (SELECT DISTINCT file_name FROM sales_csv_lines)
LEFT JOIN checked_lines USING (file_name)
GROUP BY file_name
