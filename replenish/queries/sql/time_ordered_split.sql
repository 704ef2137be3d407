SELECT sku_id,
    count(*) - count(is_test) AS n_dropped,
    count(*) FILTER (NOT is_test) AS n_train,
    count(*) FILTER (is_test) AS n_test,
    min(date) FILTER (NOT is_test) AS train_start,
    max(date) FILTER (NOT is_test) AS train_end,
    min(date) FILTER (is_test) AS test_start,
    max(date) FILTER (is_test) AS test_end
FROM sales LEFT JOIN split_rows USING (sku_id, date)
GROUP BY sku_id
