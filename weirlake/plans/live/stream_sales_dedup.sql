-- uses: logged_events
SELECT DISTINCT * FROM logged_events
