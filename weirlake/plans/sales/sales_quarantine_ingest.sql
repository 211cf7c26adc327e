-- uses: inspected_sale_messages
SELECT topic, partition_no, log_offset, text AS value, invalid_reason,
       CASE invalid_reason WHEN 'wrong_type' THEN mistyped END AS bad_field
FROM inspected_sale_messages
WHERE invalid_reason IS NOT NULL
