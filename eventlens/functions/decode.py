"""Column expressions that turn a broker message into typed event fields.

All of this is built-in, JVM-side expression code: one permissive ``from_json``
per message into a struct whose declared fields are VARIANT values, so each
field keeps its JSON type. A field is taken only when that type fits the
declared one (text for strings, an integer literal in range for integers, any
number for doubles); anything else becomes NULL without rejecting the row. A
payload that is not one JSON object is flagged by the parser itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType, VariantType

from eventlens.model import EVENT_TYPES, PAYLOAD_SCHEMA, UNKNOWN

_CORRUPT = "_corrupt_payload"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DECLARED = {f.name: f.dataType for f in PAYLOAD_SCHEMA.fields}


def _parse_schema(fields: tuple[str, ...]) -> StructType:
    return StructType([StructField(name, VariantType()) for name in fields] + [StructField(_CORRUPT, StringType())])

# An event time is a calendar date, then maybe a time and an offset; bare years,
# bare times, epoch digits and zone names are refused.
_ISO_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z"


# The usual form among them, which can be read as it stands.
_FULL_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def payload_text(value: Column) -> Column:
    """The value bytes as text, or NULL when they are not valid UTF-8."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def parse_payload(text: Column, fields: tuple[str, ...] | None = None) -> Column:
    """The payload as a struct of declared fields (as VARIANT) plus a parse flag.

    ``fields`` limits the parse to the fields a query reads; the parser skips
    the others without building values for them.
    """
    names = tuple(f.name for f in PAYLOAD_SCHEMA.fields) if fields is None else fields
    unknown = [n for n in names if n not in _DECLARED]
    if unknown:
        raise ValueError(f"not payload fields: {unknown}")
    return F.from_json(text, _parse_schema(names), _PARSE_OPTIONS)


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when the text is one JSON object (NULL, empty, arrays and scalars are not)."""
    return parsed.isNotNull() & parsed.getField(_CORRUPT).isNull() & ~_has_more(text)


def _has_more(text: Column) -> Column:
    """True when other text follows a JSON object, which the parser passes over.

    An object whose only closing brace ends the text has nothing after it. Others
    are parsed once more as the one element of an array, and where a bracket follows
    a brace also as a field, since each wrapping hides what its own closing sign starts.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    plain = F.instr(text, "}") == F.length(F.rtrim(text, F.lit(" \t\r\n")))
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<_:string>>", strict)
    field = F.from_json(F.concat(F.lit('{"_":'), text, F.lit("}")), StructType.fromDDL(f"_ struct<_: string>, {_CORRUPT} string"), _PARSE_OPTIONS)
    alone = (F.coalesce(F.size(element), F.lit(-1)) == 1) & (~text.rlike(r"\}\s*\]") | field.getField(_CORRUPT).isNull())
    return F.when(plain, F.lit(False)).otherwise(~alone)


def typed_field(parsed: Column, name: str) -> Column:
    """One payload field in its declared type, or NULL when the JSON type does not fit.

    Strings must be JSON text; integers must be integer literals within range
    (a fractional or exponent literal is not an integer); doubles take any
    JSON number.
    """
    declared = _DECLARED[name]
    value = parsed.getField(name)
    json_type = F.schema_of_variant(value)
    if isinstance(declared, StringType):
        return F.when(json_type == "STRING", value.cast("string"))
    if isinstance(declared, IntegerType):
        return F.when(json_type == "BIGINT", F.try_variant_get(value, "$", "int"))
    if isinstance(declared, DoubleType):
        is_number = (json_type == "BIGINT") | (json_type == "DOUBLE") | json_type.startswith("DECIMAL")
        return F.when(is_number, F.try_variant_get(value, "$", "double"))
    raise ValueError(f"no decoding rule for {name}")


def event_time(text: Column) -> Column:
    """ISO 8601 event time converted to UTC; no offset means UTC; else NULL."""
    full = F.regexp_replace(text, r"(:[0-9.,]+)([+-][0-9]{2}):?([0-9]{2})?\z", "$1$2:$3")
    completed = F.regexp_replace(F.regexp_replace(full, r":\z", ":00"), ",", ".")
    return F.when(text.rlike(_FULL_TIME), F.try_to_timestamp(text)).when(text.rlike(_ISO_TIME), F.try_to_timestamp(completed))


def derived_region(event_type: Column, region: Column, service: Column) -> Column:
    """Errors are keyed by service, other events by region; NULL becomes unknown."""
    return F.coalesce(F.when(event_type == "system_error", service).otherwise(region), F.lit(UNKNOWN))


def reject_reason(is_object: Column, event_type: Column, event_ts: Column) -> Column:
    """The first failed check of a message, or NULL for a valid event."""
    return (
        F.when(~is_object, F.lit("malformed_json"))
        .when(event_type.isNull(), F.lit("missing_event_type"))
        .when(~event_type.isin(*EVENT_TYPES), F.lit("unknown_event_type"))
        .when(event_ts.isNull(), F.lit("bad_timestamp"))
    )
