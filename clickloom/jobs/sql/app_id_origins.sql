SELECT
    source_schema,
    classified.app_id,
    CASE
        WHEN source_manifest.app_id IS NOT NULL THEN 'manifest'
        WHEN raw.context_app_name IS NOT NULL THEN 'event'
        ELSE 'nowhere'
    END AS app_id_origin,
    count(*) AS event_count
FROM classified JOIN source_manifest ON source_name = source_schema
GROUP BY ALL
