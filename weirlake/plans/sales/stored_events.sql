SELECT * FROM sale_history
