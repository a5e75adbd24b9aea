SELECT object_name[:-6] AS block_id, octet_length(content)::INTEGER AS content_bytes,
       md5(content) AS content_md5
FROM block_objects WHERE ends_with(object_name, '.cbor')
