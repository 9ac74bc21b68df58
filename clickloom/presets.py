"""Default settings for an example publisher with web, mobile and server-side sources."""

from datetime import datetime

from clickloom.settings import Context, Field, Layout, Settings

# Standard fields in base table column order, each with its raw column aliases in order of precedence.
# The misspelled campaign parameters are real column names: trackers create a column for any parameter in a link.
FIELDS = (
    Field("app_id", ("context_app_name",)),
    Field("domain_userid", ("anonymous_id",)),
    Field("event_id", ("id",)),
    Field("user_id", ("user_id", "userid", "user_testing")),
    Field("collector_tstamp", ("received_at",), "timestamp_ntz"),
    Field("br_lang", ("context_locale",)),
    Field("br_cookies", ("browser_cookie_enabled",), "boolean"),
    Field("derived_tstamp", ("timestamp",), "timestamp_ntz"),
    Field("dvce_created_tstamp", ("original_timestamp",), "timestamp_ntz"),
    Field("dvce_screenheight", ("context_screen_height", "screen_height"), "int"),
    Field("dvce_screenwidth", ("context_screen_width", "screen_width"), "int"),
    Field("dvce_sent_tstamp", ("sent_at",), "timestamp_ntz"),
    Field("event", ("event",)),
    Field("event_vendor", ("context_app_namespace",)),
    Field("name_tracker", ("context_library_name",)),
    Field("os_timezone", ("context_timezone",)),
    Field("page_urlquery", ("context_page_search",)),
    Field("user_ipaddress", ("context_ip",)),
    Field("useragent", ("context_user_agent", "user_agent")),
    Field("v_tracker", ("context_library_version",)),
    Field("mkt_content", ("context_campaign_content", "context_campaign_contnet")),
    Field(
        "mkt_medium",
        (
            "context_campaign_medium",
            "context_campaign_utm_medium",
            "context_campaign_amp_medium",
            "context_campaign_meduim",
        ),
    ),
    Field("mkt_name", ("context_campaign_campaign_name", "context_campaign_name")),
    Field("mkt_term", ("context_campaign_term", "context_campaign_utm_term")),
    Field(
        "mkt_source",
        (
            "context_campaign_source",
            "context_campaign_utm_source",
            "context_campaign_suorce",
        ),
    ),
    Field(
        "mkt_campaign",
        (
            "context_campaign_utm_campaign",
            "context_campaign_campaign",
            "context_campaign_amp_medium",
            "context_campaign_cmapaign",
        ),
    ),
    Field("page_title", ("context_page_title", "title", "page_title")),
    Field("page_urlpath", ("context_page_path", "path", "page_path")),
    Field("page_referrer", ("context_page_referrer", "referrer")),
    Field("page_url", ("page_url", "url", "context_page_url")),
    Field("event_name", ("event_text", "event", "name")),
    Field("podcast_name", ("podcast_name", "podcast", "series_name")),
    Field("mailing_list", ("mailing_list",)),
    Field("social_channel_navigated_to", ("social_channel_navigated_to",)),
    Field("resource_series", ("resource_series",)),
)

# Contexts in final table column order: two standard contexts built from device columns, then three custom contexts.
CONTEXTS = (
    Context(
        name="mobile_context",
        schema_uri="iglu:org.example/mobile_context/jsonschema/1-0-3",
        vendor="org_example",
        fields=(
            Field("osVersion", ("context_os_version",)),
            Field("osType", ("context_os_name",)),
            Field("deviceManufacturer", ("context_device_manufacturer",)),
            Field("deviceModel", ("context_device_model",)),
            Field("carrier", ("context_network_carrier",)),
        ),
        static_rules=False,
    ),
    Context(
        name="mobile_application",
        schema_uri="iglu:org.example/application/jsonschema/1-0-0",
        vendor="org_example",
        fields=(
            Field("build", ("context_app_build",)),
            Field("version", ("context_app_version",)),
        ),
        static_rules=False,
    ),
    Context(
        name="ui_element",
        schema_uri="iglu:com.example/ui_element/jsonschema/1-0-0",
        vendor="com_example",
        condition_fields=(
            "podcast_name",
            "social_channel_navigated_to",
            "resource_series",
        ),
        null_test_field="resource_series",
    ),
    Context(
        name="email_list",
        schema_uri="iglu:com.example/email_list/jsonschema/1-0-0",
        vendor="com_example",
        condition_fields=("mailing_list",),
    ),
    Context(
        name="resource",
        schema_uri="iglu:com.example/resource/jsonschema/1-0-0",
        vendor="com_example",
        fields=(
            Field("resource_id", ("resource_id",)),
            Field(
                "resource_title",
                ("book_name", "context_page_title", "title", "page_title"),
            ),
        ),
        required_field="resource_id",
        title_field="resource_title",
    ),
)

# Optional context for e-commerce events; add it with `DEFAULTS.with_contexts(PRODUCT_CONTEXT)`.
PRODUCT_CONTEXT = Context(
    name="product",
    schema_uri="iglu:com.example/product/jsonschema/1-0-0",
    vendor="com_example",
    fields=(
        Field("product_id", ("product_id",)),
        Field("product_name", ("product_name", "item_name")),
        Field("product_price", ("price",), "decimal(20,2)"),
    ),
)

RAW_TABLES = (
    "web_pages",
    "web_actions",
    "ios_events",
    "android_events",
    "server_events",
    "identity_calls",
)

# End of the example data, used as the reference time for report lookback windows.
END_OF_HISTORY = datetime(2025, 2, 1)

DEFAULTS = Settings(
    fields=FIELDS,
    contexts=CONTEXTS,
    brand="| Example",
    layout=Layout(raw_tables=RAW_TABLES),
    clock=END_OF_HISTORY,
)
