WITH stages (scale_level) AS (VALUES ('pilot'), ('apps'), ('no_billing'), ('full')),
survivors AS (
    SELECT scale_level, source_relation
    FROM stages
    JOIN copies ON CASE scale_level
        WHEN 'pilot' THEN source_schema IN ('site_web', 'radio_android')
        WHEN 'apps' THEN regexp_full_match(source_schema, 'site_web|(radio|reader|tips)_(ios|android)')
        WHEN 'no_billing' THEN source_schema <> 'billing'
        ELSE true
    END
    QUALIFY row_number() OVER (PARTITION BY scale_level, event_id ORDER BY precedence) = 1
)
SELECT
    scale_level,
    count(source_relation) AS total_rows,
    count(DISTINCT source_relation) AS unique_sources,
    TIMESTAMP '2025-02-01' AS measured_at
FROM stages LEFT JOIN survivors USING (scale_level)
GROUP BY scale_level
