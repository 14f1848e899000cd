"""The event line schema: 131 tab-separated fields, each with a name and a type."""

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum


class FieldType(Enum):
    """The required data type of a non-empty field."""

    STRING = "S"
    INTEGER = "I"
    DOUBLE = "D"
    BOOLEAN = "B"
    TIME = "T"
    JSON = "J"


@dataclass(frozen=True)
class Field:
    """A field of an event line; ``position`` is zero-based."""

    name: str
    position: int
    type: FieldType


# The field names in line order. A suffix gives the type; fields without one are strings.
_LAYOUT = """
    app_id platform etl_tstamp:T collector_tstamp:T dvce_created_tstamp:T event event_id txn_id:I
    name_tracker v_tracker v_collector v_etl
    user_id user_ipaddress user_fingerprint domain_userid domain_sessionidx:I network_userid
    geo_country geo_region geo_city geo_zipcode geo_latitude:D geo_longitude:D geo_region_name
    ip_isp ip_organization ip_domain ip_netspeed
    page_url page_title page_referrer
    page_urlscheme page_urlhost page_urlport:I page_urlpath page_urlquery page_urlfragment
    refr_urlscheme refr_urlhost refr_urlport:I refr_urlpath refr_urlquery refr_urlfragment
    refr_medium refr_source refr_term
    mkt_medium mkt_source mkt_term mkt_content mkt_campaign
    contexts:J
    se_category se_action se_label se_property se_value:D
    unstruct_event:J
    tr_orderid tr_affiliation tr_total:D tr_tax:D tr_shipping:D tr_city tr_state tr_country
    ti_orderid ti_sku ti_name ti_category ti_price:D ti_quantity:I
    pp_xoffset_min:I pp_xoffset_max:I pp_yoffset_min:I pp_yoffset_max:I
    useragent br_name br_family br_version br_type br_renderengine br_lang
    br_features_pdf:B br_features_flash:B br_features_java:B br_features_director:B
    br_features_quicktime:B br_features_realplayer:B br_features_windowsmedia:B
    br_features_gears:B br_features_silverlight:B br_cookies:B
    br_colordepth br_viewwidth:I br_viewheight:I
    os_name os_family os_manufacturer os_timezone
    dvce_type dvce_ismobile:B dvce_screenwidth:I dvce_screenheight:I
    doc_charset doc_width:I doc_height:I
    tr_currency tr_total_base:D tr_tax_base:D tr_shipping_base:D
    ti_currency ti_price_base:D base_currency
    geo_timezone mkt_clickid mkt_network etl_tags
    dvce_sent_tstamp:T refr_domain_userid refr_dvce_tstamp:T
    derived_contexts:J
    domain_sessionid derived_tstamp:T
    event_vendor event_name event_format event_version event_fingerprint true_tstamp:T
"""


def _parse_field(position: int, entry: str) -> Field:
    name, _, type_code = entry.partition(":")
    return Field(name, position, FieldType(type_code or "S"))


FIELDS = tuple(
    _parse_field(position, entry) for position, entry in enumerate(_LAYOUT.split())
)
FIELD_BY_NAME = {field.name: field for field in FIELDS}


def field_names(*types: FieldType) -> tuple[str, ...]:
    """Return the names of all fields of the given types, in schema order."""
    return tuple(field.name for field in FIELDS if field.type in types)


def field_positions(field_type: FieldType) -> tuple[int, ...]:
    """Return the positions of all fields of the given type."""
    return tuple(field.position for field in FIELDS if field.type is field_type)


def get_fields_by_name(names: Iterable[str]) -> tuple[Field, ...]:
    """Return the named fields, deduplicated and in schema order."""
    requested_names = set(names)
    return tuple(field for field in FIELDS if field.name in requested_names)


STRING_FIELDS = field_names(FieldType.STRING)
JSON_FIELDS = field_names(FieldType.JSON)

# Fields that criteria compare by the string form of the parsed value instead of the raw text.
NORMALISED_TYPES = (FieldType.INTEGER, FieldType.DOUBLE, FieldType.TIME)
NORMALISED_FIELDS = field_names(*NORMALISED_TYPES)

# Fields that a plain criterion can match.
COMPARABLE_TYPES = (FieldType.STRING, *NORMALISED_TYPES)
COMPARABLE_FIELDS = field_names(*COMPARABLE_TYPES)

COOKIE_FIELDS = ("domain_userid", "network_userid")
IDENTIFIER_FIELDS = ("user_id", "user_ipaddress", "user_fingerprint", *COOKIE_FIELDS)

# Placeholder user_id values that trackers send for anonymous users.
USER_ID_PLACEHOLDERS = ("undefined", "null")
