SELECT DISTINCT height, block_id, len(events)::INTEGER AS event_count
FROM block_records JOIN block_headers USING (block_id)
WHERE collection_count > 0 AND error IS NULL AND len(events) > 0
