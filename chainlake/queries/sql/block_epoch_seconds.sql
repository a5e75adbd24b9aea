SELECT height, floor(epoch(block_ts))::BIGINT AS block_time FROM block_headers
