-- Every enriched copy with its final columns gathered in `final_row`.
SELECT *, struct_pack(
    event_id, user_id, domain_userid, collector_tstamp, derived_tstamp, dvce_created_tstamp, dvce_sent_tstamp,
    user_ipaddress, useragent, page_url, page_title, page_referrer, page_urlpath, os_timezone, br_lang, br_cookies,
    dvce_screenwidth, dvce_screenheight, event_vendor, name_tracker, v_tracker,
    mkt_content, mkt_medium, mkt_name, mkt_term, mkt_source, mkt_campaign,
    app_id, original_event_name, event_name, event,
    contexts_org_example_mobile_context_1, contexts_org_example_mobile_application_1,
    contexts_com_example_ui_element_1, contexts_com_example_email_list_1, contexts_com_example_resource_1,
    source_relation
) AS final_row
FROM enriched
