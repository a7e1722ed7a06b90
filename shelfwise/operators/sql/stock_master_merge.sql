SELECT DISTINCT * FROM stock_file
