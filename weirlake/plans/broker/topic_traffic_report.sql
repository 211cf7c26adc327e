-- uses: log_messages
SELECT log_name, topic, broker_day, subscribed,
       count(*) AS messages,
       count(*) - count(value) AS null_values,
       count(key) AS keyed,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       coalesce(max(octet_length(value)), 0) AS max_value_bytes,
       first(partition_no ORDER BY in_partition DESC, partition_no) AS busiest_partition
FROM (SELECT *, count(*) OVER (PARTITION BY log_name, topic, broker_day, partition_no) AS in_partition FROM log_messages)
GROUP BY ALL
