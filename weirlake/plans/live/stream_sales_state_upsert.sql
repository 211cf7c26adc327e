-- uses: stored_and_logged_events as sale_events, folded_sales
SELECT * FROM folded_sales
