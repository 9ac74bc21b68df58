SELECT
    * EXCLUDE (raw),
    raw.uuid_ts, raw.search, raw.context_campaign_sourse, raw.context_campaign_mediem, raw.context_campaign_contemt,
    raw.context_campaign_xid, raw.product_id, raw.product_name, raw.price, raw.search_text, raw.slot, raw.item_name,
    raw.seconds_played, raw.previous_id, raw.email
FROM conformed
WHERE source_relation IN (SELECT source_relation FROM declared WHERE included)
