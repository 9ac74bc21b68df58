-- The raw columns of each field by precedence. Those that feed only a context have no field.
SELECT field_name, unnest(aliases) AS raw_column, generate_subscripts(aliases, 1)::INT AS alias_place
FROM (VALUES
    ('app_id', ['context_app_name']),
    ('domain_userid', ['anonymous_id']),
    ('event_id', ['id']),
    ('user_id', ['user_id', 'userid', 'user_testing']),
    ('collector_tstamp', ['received_at']),
    ('br_lang', ['context_locale']),
    ('br_cookies', ['browser_cookie_enabled']),
    ('derived_tstamp', ['timestamp']),
    ('dvce_created_tstamp', ['original_timestamp']),
    ('dvce_screenheight', ['context_screen_height', 'screen_height']),
    ('dvce_screenwidth', ['context_screen_width', 'screen_width']),
    ('dvce_sent_tstamp', ['sent_at']),
    ('event', ['event']),
    ('event_vendor', ['context_app_namespace']),
    ('name_tracker', ['context_library_name']),
    ('os_timezone', ['context_timezone']),
    ('page_urlquery', ['context_page_search']),
    ('user_ipaddress', ['context_ip']),
    ('useragent', ['context_user_agent', 'user_agent']),
    ('v_tracker', ['context_library_version']),
    ('mkt_content', ['context_campaign_content', 'context_campaign_contnet']),
    ('mkt_medium', [
        'context_campaign_medium', 'context_campaign_utm_medium',
        'context_campaign_amp_medium', 'context_campaign_meduim'
    ]),
    ('mkt_name', ['context_campaign_campaign_name', 'context_campaign_name']),
    ('mkt_term', ['context_campaign_term', 'context_campaign_utm_term']),
    ('mkt_source', ['context_campaign_source', 'context_campaign_utm_source', 'context_campaign_suorce']),
    ('mkt_campaign', [
        'context_campaign_utm_campaign', 'context_campaign_campaign',
        'context_campaign_amp_medium', 'context_campaign_cmapaign'
    ]),
    ('page_title', ['context_page_title', 'title', 'page_title']),
    ('page_urlpath', ['context_page_path', 'path', 'page_path']),
    ('page_referrer', ['context_page_referrer', 'referrer']),
    ('page_url', ['page_url', 'url', 'context_page_url']),
    ('event_name', ['event_text', 'event', 'name']),
    ('podcast_name', ['podcast_name', 'podcast', 'series_name']),
    ('mailing_list', ['mailing_list']),
    ('social_channel_navigated_to', ['social_channel_navigated_to']),
    ('resource_series', ['resource_series']),
    (NULL, ['context_os_version', 'context_os_name', 'context_device_manufacturer', 'context_device_model']),
    (NULL, ['context_network_carrier', 'context_app_build', 'context_app_version', 'resource_id', 'book_name'])
) AS listed (field_name, aliases)
