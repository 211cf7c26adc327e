SELECT event_type, cell.name AS column_name,
       count(*) AS row_count, count(*) - count(cell.text) AS null_count, count(DISTINCT cell.text) AS distinct_count,
       min(cell.size) AS min_value, max(cell.size) AS max_value
FROM (
    SELECT event_type, unnest([
        {name: 'event_id', text: event_id, size: length(event_id)::DOUBLE},
        {name: 'sale_id', text: sale_id::VARCHAR, size: sale_id},
        {name: 'client_id', text: client_id::VARCHAR, size: client_id},
        {name: 'price', text: if(price = 0, '0', price::VARCHAR), size: price},
        {name: 'items', text: items::VARCHAR, size: items},
        {name: 'changed_field', text: changed_field, size: length(changed_field)},
        {name: 'new_value', text: new_value, size: length(new_value)},
        {name: 'reason', text: reason, size: length(reason)},
        {name: 'timestamp', text: timestamp::VARCHAR, size: epoch_ms(timestamp)}]) AS cell
    FROM sale_history
)
GROUP BY ALL
