-- Every list of sources that could become a candidate is audited, and the steps then walk through the audits.
WITH RECURSIVE source_lists AS (
    SELECT ['radio_ios'] || if(choice & 1 > 0, ['radio_android'], []) || if(choice & 2 > 0, ['site_web'], [])
        || if(choice & 4 > 0, ['shop_web'], []) AS sources
    FROM range(8) AS choices (choice)
),
audits AS (
    SELECT
        sources,
        count(source_relation) AS events,
        events - count(rename_rule_id) AS unclassified,
        100 * unclassified < events AS passes
    FROM (
        FROM source_lists LEFT JOIN copies ON list_contains(sources, source_schema)
        QUALIFY row_number() OVER (PARTITION BY sources, event_id ORDER BY precedence) = 1
    )
    GROUP BY sources
),
releases AS (
    SELECT 0 AS step, ['radio_ios'] AS live_sources, NULL::VARCHAR[] AS candidate
    UNION ALL
    SELECT step + 1, if(passes, sources, live_sources), sources
    FROM releases JOIN audits ON sources = live_sources || [['radio_android', 'site_web', 'shop_web'][step + 1]]
)
SELECT
    step,
    candidate[-1] AS added_source,
    tried.events AS candidate_events,
    tried.unclassified AS unclassified_events,
    tried.passes AS published,
    live.events AS live_events
FROM releases
JOIN audits AS tried ON tried.sources = candidate
JOIN audits AS live ON live.sources = live_sources
