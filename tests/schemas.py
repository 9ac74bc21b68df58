"""Input table schemas, so that hand-written test cases need no example files. Column types default to string."""

COLUMNS = {
    "web_pages": """
        load_id:bigint table_schema table_name id anonymous_id user_id received_at:timestamp_ntz sent_at:timestamp_ntz
        original_timestamp:timestamp_ntz timestamp:timestamp_ntz uuid_ts:timestamp_ntz context_ip context_library_name
        context_library_version context_user_agent context_locale context_timezone context_page_url context_page_path
        context_page_title context_page_referrer context_page_search url path title referrer search userid name
        browser_cookie_enabled:boolean screen_width screen_height resource_id resource_series context_campaign_source
        context_campaign_utm_source context_campaign_suorce context_campaign_sourse context_campaign_medium
        context_campaign_utm_medium context_campaign_meduim context_campaign_mediem context_campaign_amp_medium
        context_campaign_utm_campaign context_campaign_campaign context_campaign_cmapaign context_campaign_content
        context_campaign_contnet context_campaign_contemt context_campaign_term context_campaign_utm_term
        context_campaign_campaign_name context_campaign_name context_campaign_xid
    """,
    "web_actions": """
        load_id:bigint table_schema table_name id anonymous_id user_id received_at:timestamp_ntz sent_at:timestamp_ntz
        original_timestamp:timestamp_ntz timestamp:timestamp_ntz uuid_ts:timestamp_ntz context_ip context_library_name
        context_library_version context_user_agent context_locale context_timezone context_page_url context_page_path
        context_page_title context_page_referrer context_page_search event event_text resource_id resource_series
        book_name podcast_name mailing_list social_channel_navigated_to product_id product_name price:decimal(10,2)
        search_text slot:bigint app_id context_campaign_source context_campaign_suorce context_campaign_medium
        context_campaign_meduim context_campaign_utm_campaign context_campaign_name context_campaign_content page_url
        page_path page_title podcast series_name item_name user_testing
    """,
    "ios_events": """
        load_id:bigint table_schema table_name id anonymous_id user_id received_at:timestamp_ntz sent_at:timestamp_ntz
        original_timestamp:timestamp_ntz timestamp:timestamp_ntz uuid_ts:timestamp_ntz context_ip context_library_name
        context_library_version event event_text name context_locale context_timezone context_app_name
        context_app_namespace context_app_version context_app_build context_os_name context_os_version
        context_device_manufacturer context_device_model context_network_carrier context_screen_width:bigint
        context_screen_height:bigint resource_id title podcast_name seconds_played:double
    """,
    "android_events": """
        load_id:bigint table_schema table_name id anonymous_id user_id:bigint received_at:timestamp_ntz
        sent_at:timestamp_ntz original_timestamp:timestamp_ntz timestamp:timestamp_ntz uuid_ts:timestamp_ntz context_ip
        context_library_name context_library_version event event_text name context_locale context_timezone
        context_app_name context_app_namespace context_app_version context_app_build:bigint context_os_name
        context_os_version context_device_manufacturer context_device_model context_network_carrier
        context_screen_width:bigint context_screen_height:bigint resource_id title podcast seconds_played:double
        screen_width screen_height slot
    """,
    "server_events": """
        load_id:bigint table_schema table_name id anonymous_id user_id:bigint received_at:timestamp_ntz
        sent_at:timestamp_ntz original_timestamp:timestamp_ntz timestamp:timestamp_ntz uuid_ts:timestamp_ntz
        context_library_name context_library_version event event_text user_agent mailing_list product_id item_name
        price:decimal(10,2)
    """,
    "identity_calls": """
        load_id:bigint table_schema table_name id anonymous_id user_id received_at:timestamp_ntz sent_at:timestamp_ntz
        original_timestamp:timestamp_ntz timestamp:timestamp_ntz uuid_ts:timestamp_ntz context_ip context_library_name
        context_library_version previous_id email
    """,
    "source_manifest": """
        source_name app_id included:boolean table_names:array<string>
    """,
    "rename_rules": """
        rule_id:bigint target_event source_pattern pattern_type priority:int is_active:boolean
    """,
    "static_context_rules": """
        rule_id:bigint table_schema table_name context_type context_data is_active:boolean
    """,
    "conditional_context_rules": """
        rule_id:bigint table_schema table_name context_type condition_field condition_operator condition_value
        context_data is_active:boolean
    """,
    "inline_contexts": """
        entry_id:bigint relation_name context_key context_data
    """,
    "export_lines": """
        line_id:bigint table_schema table_name line_text
    """,
}


def table_ddl(table: str) -> str:
    columns = (column.partition(":") for column in COLUMNS[table].split())
    return ", ".join(
        f"`{name}` {data_type or 'string'}" for name, _, data_type in columns
    )
