"""Column expressions: JSON paths, instants and text normalisation."""

from callcost.functions.instants import (
    date_prefix,
    hours_between,
    iso_date,
    iso_weekday,
    parse_instant,
    seconds_between,
    utc_date,
    utc_hour,
    week_start,
)
from callcost.functions.json_paths import is_json, is_json_object, json_path, webhook_field, webhook_fields
from callcost.functions.text import (
    email_domain,
    folder_of,
    is_blank,
    lower_stripped,
    normalized_email,
    normalized_label,
    normalized_phone,
    sha256_hex,
    strip_white_space,
)

__all__ = [
    "date_prefix",
    "email_domain",
    "folder_of",
    "hours_between",
    "is_blank",
    "is_json",
    "is_json_object",
    "iso_date",
    "iso_weekday",
    "json_path",
    "lower_stripped",
    "normalized_email",
    "normalized_label",
    "normalized_phone",
    "parse_instant",
    "seconds_between",
    "sha256_hex",
    "strip_white_space",
    "utc_date",
    "utc_hour",
    "webhook_field",
    "webhook_fields",
    "week_start",
]
