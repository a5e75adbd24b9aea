SELECT DISTINCT height, block_id, collection_count, block_time, len(events)::INTEGER AS event_count,
       error
FROM block_records JOIN block_headers USING (block_id)
