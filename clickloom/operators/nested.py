"""Convert contexts to nested types, so that SQL can access them by path instead of parsing JSON strings."""

from pyspark.sql import DataFrame

from clickloom.functions.envelopes import (
    parse_data_variant,
    has_context,
    int_member,
    member_text,
    extract_schema_uri,
)
from clickloom.functions.expressions import to_aliased_columns, quoted
from clickloom.settings import Settings

# Output column -> (context, member name), for top-level members of a context's data object.
OBJECT_MEMBERS = {
    "os_type": ("mobile_context", "osType"),
    "os_version": ("mobile_context", "osVersion"),
    "device_manufacturer": ("mobile_context", "deviceManufacturer"),
    "device_model": ("mobile_context", "deviceModel"),
    "carrier": ("mobile_context", "carrier"),
    "app_version": ("mobile_application", "version"),
    "app_build": ("mobile_application", "build"),
    "resource_id": ("resource", "resource_id"),
    "resource_title": ("resource", "resource_title"),
}


def nest_contexts(final_events: DataFrame, settings: Settings) -> DataFrame:
    """Convert each context column to a non-null array of at most one `struct<schema: string, data: variant>`.

    The data is a variant because payloads have no common schema. Read a member with `get(column, 0).data:[0].name`.
    """
    nested_exprs = {}
    for column in (quoted(context.column) for context in settings.contexts):
        envelope = f"named_struct('schema', {extract_schema_uri(column)}, 'data', {parse_data_variant(column)})"
        nested_exprs[column] = (
            f"if({has_context(column)}, array({envelope}), array()) AS {column}"
        )
    return final_events.selectExpr(
        *(
            nested_exprs.get(column, column)
            for column in map(quoted, final_events.columns)
        )
    )


def payload_members(nested_events: DataFrame, settings: Settings) -> DataFrame:
    """Extract the device, app, resource, UI and email payload members from events with nested contexts."""

    def envelope_expr(context: str) -> str:
        return f"get({quoted(settings.context(context).column)}, 0)"

    def first_element_expr(context: str) -> str:
        return f"try_variant_get({envelope_expr(context)}.data, '$[0]')"

    def element_count_expr(context: str) -> str:
        return f"array_size(try_cast({envelope_expr(context)}.data AS array<variant>))"

    members = to_aliased_columns(
        **{
            name: member_text(f"{envelope_expr(context)}.data", key)
            for name, (context, key) in OBJECT_MEMBERS.items()
        },
        ui_schema=f"{envelope_expr('ui_element')}.schema",
        ui_elements=element_count_expr("ui_element"),
        ui_name=member_text(first_element_expr("ui_element"), "name"),
        ui_action=member_text(first_element_expr("ui_element"), "action"),
        email_schema=f"{envelope_expr('email_list')}.schema",
        email_lists=element_count_expr("email_list"),
        list_id=int_member(first_element_expr("email_list"), "id"),
        list_name=member_text(first_element_expr("email_list"), "name"),
    )
    return nested_events.select("event_id", *members)
