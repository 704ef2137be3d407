SELECT date, sku_id, category, units_sold
FROM checked_lines
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY sku_id, date ORDER BY file_name DESC, line_no DESC) = 1
