SELECT store_name, map(list(product_name), list(warning_level)) AS levels
FROM warning_thresholds GROUP BY store_name
