-- uses: logged_events
SELECT * EXCLUDE (timestamp) FROM logged_events
