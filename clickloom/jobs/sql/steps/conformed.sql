-- Every raw row in the base layout, with the raw row beside it.
SELECT
    source_relation,
    load_id,
    context_app_name AS app_id,
    anonymous_id AS domain_userid,
    id AS event_id,
    coalesce(user_id, userid, user_testing) AS user_id,
    received_at AS collector_tstamp,
    context_locale AS br_lang,
    browser_cookie_enabled AS br_cookies,
    "timestamp" AS derived_tstamp,
    original_timestamp AS dvce_created_tstamp,
    coalesce(
        try_cast(context_screen_height AS INT), try_cast(regexp_extract(screen_height, '^\s*([+-]?\d+)\s*$', 1) AS INT)
    ) AS dvce_screenheight,
    coalesce(
        try_cast(context_screen_width AS INT), try_cast(regexp_extract(screen_width, '^\s*([+-]?\d+)\s*$', 1) AS INT)
    ) AS dvce_screenwidth,
    sent_at AS dvce_sent_tstamp,
    event,
    context_app_namespace AS event_vendor,
    context_library_name AS name_tracker,
    context_timezone AS os_timezone,
    context_page_search AS page_urlquery,
    context_ip AS user_ipaddress,
    coalesce(context_user_agent, user_agent) AS useragent,
    context_library_version AS v_tracker,
    coalesce(context_campaign_content, context_campaign_contnet) AS mkt_content,
    coalesce(
        context_campaign_medium, context_campaign_utm_medium, context_campaign_amp_medium, context_campaign_meduim
    ) AS mkt_medium,
    coalesce(context_campaign_campaign_name, context_campaign_name) AS mkt_name,
    coalesce(context_campaign_term, context_campaign_utm_term) AS mkt_term,
    coalesce(context_campaign_source, context_campaign_utm_source, context_campaign_suorce) AS mkt_source,
    coalesce(
        context_campaign_utm_campaign, context_campaign_campaign, context_campaign_amp_medium, context_campaign_cmapaign
    ) AS mkt_campaign,
    coalesce(context_page_title, title, page_title) AS page_title,
    coalesce(context_page_path, path, page_path) AS page_urlpath,
    coalesce(context_page_referrer, referrer) AS page_referrer,
    coalesce(page_url, url, context_page_url) AS page_url,
    coalesce(event_text, event, name) AS event_name,
    coalesce(podcast_name, podcast, series_name) AS podcast_name,
    mailing_list,
    social_channel_navigated_to,
    resource_series,
    json_merge_patch('{}', json_object(
        'carrier', context_network_carrier,
        'deviceManufacturer', context_device_manufacturer,
        'deviceModel', context_device_model,
        'osType', context_os_name,
        'osVersion', context_os_version
    ))::VARCHAR AS mobile_context_data,
    json_merge_patch('{}', json_object(
        'build', context_app_build, 'version', context_app_version
    ))::VARCHAR AS mobile_application_data,
    json_merge_patch('{}', json_object(
        'resource_id', resource_id, 'resource_title', coalesce(book_name, context_page_title, title, page_title)
    ))::VARCHAR AS resource_data,
    raw
FROM raw_rows AS raw
