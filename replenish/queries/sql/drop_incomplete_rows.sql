SELECT * FROM sales WHERE category IS NOT NULL AND units_sold IS NOT NULL
