-- uses: inspected_sale_messages
SELECT topic, count(*) AS messages,
       CASE WHEN bool_or(invalid_reason = 'unknown_topic') THEN 'skipped'
            WHEN bool_or(invalid_reason IN ('not_json', 'wrong_type')) THEN 'failed'
            ELSE 'loaded' END AS status,
       if(status = 'loaded', count(value), 0) AS stored_rows
FROM inspected_sale_messages
GROUP BY topic
