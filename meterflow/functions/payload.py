"""The reading payload: its schema and its parser.

A payload is one JSON object with the fields t_measurement, t_report,
device_id, signal_name and value.  Times may be JSON numbers or strings that
hold a number; they are kept to seven decimals (rounded half up), and a time
needing more than ten integer digits becomes NULL.  value is a JSON number,
NaN included.  Unknown fields and field order are ignored.  A field of the
wrong type becomes NULL on its own; a payload that is not one JSON object
(empty, truncated, plain text, an array, binary junk) yields all-NULL fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, StructField, StructType

from meterflow.functions.times import TIME_TYPE

READING_COLUMNS = ["t_measurement", "t_report", "device_id", "signal_name", "value"]
SERIES_KEYS = ["device_id", "signal_name"]

READING_SCHEMA = StructType(
    [
        StructField("t_measurement", TIME_TYPE),
        StructField("t_report", TIME_TYPE),
        StructField("device_id", StringType()),
        StructField("signal_name", StringType()),
        StructField("value", DoubleType()),
    ]
)

# NaN may stand for a number; in all else standard JSON decides.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}

_RAW_READING = "array<struct<" + ", ".join(f"{c}: variant" for c in READING_COLUMNS) + ">>"
_NUMBER_TEXT = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity)\s*$"
_NUMBER = "^(BIGINT|DECIMAL|DOUBLE|FLOAT|INT|SMALLINT|TINYINT)"


# Payloads as nearly all meters write them: known fields with values of their type, and others with plain values.
# These are read straight into columns; all others are looked at field by field.
_NUMBER_TOKEN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_TIME_TOKEN = r"(?:0|[1-9]\d{0,9}+)(?:\.\d{1,7}+)?+"
_TEXT_TOKEN = r'"[ !#-\[\]-~]*+"'
_USUAL_FIELD = (
    rf'(?:"t_(?:measurement|report)" ?+: ?+(?:{_TIME_TOKEN}|"{_TIME_TOKEN}"|null)'
    rf'|"(?:device_id|signal_name)" ?+: ?+(?:{_TEXT_TOKEN}|null)'
    rf'|"value" ?+: ?+(?:{_NUMBER_TOKEN}|NaN|null)'
    rf'|"(?!(?:t_measurement|t_report|device_id|signal_name|value)")\w++" ?+: ?+(?:{_NUMBER_TOKEN}|{_TEXT_TOKEN}|true|false|null))'
)
_USUAL = rf"^\{{{_USUAL_FIELD}(?:, ?+{_USUAL_FIELD})*+\}}$"
_STRINGS = r'"(?:[^"\\]|\\.)*+"'


def payload_text(value: Column) -> Column:
    """Payload bytes (or text) as UTF-8 text, byte for byte."""
    return value.cast("string")


def _one_value(value: Column, schema: str) -> Column:
    """The payload read as one JSON value of the array type ``schema``; NULL if it is anything else.

    The JSON reader stops after the first value it finds.  As the first of two
    array elements, a payload with anything after its value, or with several
    values, doesn't give exactly two elements.  The reader that takes NaN also
    takes infinite numbers, which JSON doesn't have.
    """
    text = payload_text(value)
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), schema, JSON_OPTIONS)
    infinite = text.rlike("INF|Infinity") & F.regexp_replace(text, _STRINGS, "").rlike("INF|Infinity")
    return F.when(~infinite & (F.size(elements) == 2), elements[0])


def _kind(field: Column) -> Column:
    """JSON type of a field as Spark names it, e.g. STRING or DECIMAL(3,1)."""
    return F.schema_of_variant(field)


def _as_json_type(field: Column, dtype: DataType) -> Column:
    """A field of a reading in its column type; NULL when the payload holds another JSON type."""
    kind, read = _kind(field), F.try_variant_get(field, "$", dtype.simpleString())
    if isinstance(dtype, StringType):
        return F.when(kind == "STRING", read)
    # Times may also be strings that hold a number.
    return F.when(kind.rlike(_NUMBER if isinstance(dtype, DoubleType) else f"{_NUMBER}|^STRING"), read)


def parse_payload(value: Column) -> Column:
    """Parse a payload column (binary or string) into a reading struct.

    The struct is never NULL: an unparsable payload gives a struct whose five
    fields are NULL, so the reading row is kept and later checks flag it.
    """
    # As the argument of a function over an array, the parsed object is computed once, not once a field.
    by_field = F.transform(
        F.array(_one_value(value, _RAW_READING)),
        lambda raw: F.struct(*[_as_json_type(raw[f.name], f.dataType).alias(f.name) for f in READING_SCHEMA.fields]),
    )[0]
    text = payload_text(value)
    return F.when(text.rlike(_USUAL), F.from_json(text, READING_SCHEMA, JSON_OPTIONS)).otherwise(by_field)


def array_elements(value: Column) -> Column:
    """The elements of a payload that is one JSON array; NULL if it is anything else."""
    return _one_value(value, "array<array<variant>>")


def parse_element(element: Column) -> Column:
    """An array element as a reading struct, by the rules for a payload; NULL unless it is an object."""
    fields = [
        _as_json_type(F.try_variant_get(element, f"$.{f.name}", "variant"), f.dataType).alias(f.name) for f in READING_SCHEMA.fields
    ]
    return F.when(_kind(element).startswith("OBJECT"), F.struct(*fields))


def reading_columns(parsed: Column) -> list[Column]:
    """The five reading columns of a parsed struct, in table order."""
    return [parsed[c].alias(c) for c in READING_COLUMNS]


def top_level_fields(value: Column) -> Column:
    """Comma-joined, byte-ordered distinct top-level field names; NULL unless one JSON object."""
    fields = _one_value(value, "array<map<string, variant>>")
    return F.when(fields.isNotNull(), F.array_join(F.array_sort(F.array_distinct(F.map_keys(fields))), ","))


def time_is_quoted(value: Column) -> Column:
    """TRUE when the payload's t_measurement is a JSON string rather than a number."""
    return F.coalesce(_kind(_one_value(value, _RAW_READING)["t_measurement"]) == "STRING", F.lit(False))


def coerce_readings(df):
    """Readings whose columns arrive as text (an export, a CSV) with the reading types.

    Times become DECIMAL(17,7) and value DOUBLE; text that is not a number
    becomes NULL instead of failing the job, and series keys are kept as text.
    """
    def typed(f: StructField) -> Column:
        if f.name not in df.columns:
            return F.lit(None).cast(f.dataType)
        text = F.col(f.name).cast("string")
        # A cast alone would also take Java's forms of a double, such as 1d.
        return text if isinstance(f.dataType, StringType) else F.when(text.rlike(_NUMBER_TEXT), text.try_cast(f.dataType))

    return df.select(*[typed(f).alias(f.name) for f in READING_SCHEMA.fields])
