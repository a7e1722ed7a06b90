SELECT sku_id, sale_date, store_id, sum(quantity_sold) AS units_sold FROM till_sales GROUP BY ALL
