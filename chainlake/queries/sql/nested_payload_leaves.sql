WITH RECURSIVE
-- include: archived_payloads
tree AS (
    SELECT n.tx_id, n.event_type, field_name AS leaf_path, json_extract(item, '$.value') AS node
    FROM nodes n JOIN tagged USING (row_no, field_pos) WHERE tag = 'None'
    UNION ALL
    SELECT tx_id, event_type, leaf_path || child.step, child.node
    FROM (
        SELECT *, unnest(CASE json_extract_string(node, '$.type')
            WHEN 'Optional' THEN [{step: '', node: json_extract(node, '$.value')}]
            WHEN 'Array' THEN list_transform(json_extract(node, '$.value[*]'),
                lambda x, i: {step: '[' || (i - 1) || ']', node: x})
            WHEN 'Dictionary' THEN flatten(list_transform(json_extract(node, '$.value[*]'),
                lambda x, i: [{step: '[' || (i - 1) || '].key', node: json_extract(x, '$.key')},
                              {step: '[' || (i - 1) || '].value', node: json_extract(x, '$.value')}]))
            WHEN 'Struct' THEN list_transform(json_extract(node, '$.value.fields[*]'),
                lambda x: {step: '.' || json_extract_string(x, '$.name'),
                           node: json_extract(x, '$.value')})
            END) AS child
        FROM tree
    )
)
SELECT tx_id, event_type, leaf_path, json_extract_string(node, '$.type') AS leaf_type,
       json_extract_string(node, '$.value') AS leaf_value
FROM tree WHERE json_type(node, '$.value') IN ('VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT')
