SELECT max(height) AS sealed_head FROM block_headers WHERE sealed
