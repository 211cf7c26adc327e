-- uses: logged_events
SELECT * FROM sale_history UNION ALL SELECT * FROM logged_events
