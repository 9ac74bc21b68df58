-- Every row of a declared relation, classified as if it were the only copy of its id.
SELECT
    conformed.* REPLACE (
        coalesce(source_manifest.app_id, conformed.app_id, 'unknown') AS app_id,
        coalesce(target_event, conformed.event_name) AS event_name,
        CASE coalesce(target_event, conformed.event_name)
            WHEN 'page_view' THEN 'page_view' WHEN 'page_ping' THEN 'page_ping' ELSE 'unstruct'
        END AS event
    ),
    conformed.event_name AS original_event_name,
    source_name AS source_schema,
    winners.included,
    precedence,
    rule_id AS rename_rule_id
FROM conformed
JOIN winners USING (source_relation)
JOIN source_manifest USING (source_name)
