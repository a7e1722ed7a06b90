SELECT DISTINCT sku_id, product_name, category, location AS zone, aisle AS aisle_location, supplier, unit_cost AS unit_price,
       date_added AS last_restocked, system_quantity AS units_in_stock
FROM stock_file
