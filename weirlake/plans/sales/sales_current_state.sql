-- uses: stored_events as sale_events, folded_sales
SELECT * FROM folded_sales
