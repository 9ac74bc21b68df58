SELECT event_id, source_relation, coalesce(
    '[{"data":' || coalesce(fixed_product, nullif(json_merge_patch('{}', json_object(
        'product_id', raw.product_id,
        'product_name', coalesce(raw.product_name, raw.item_name),
        'product_price', raw.price::VARCHAR
    ))::VARCHAR, '{}')) || ',"schema":"iglu:com.example/product/jsonschema/1-0-0"}]',
    '[]'
) AS contexts_com_example_product_1
FROM final_events
