"""JSON path extraction as column expressions.

A text counts as JSON only if it is exactly one value in standard notation (``is_json``): Spark's
own readers also take single quotes, raw line breaks in strings and text after the value.

``get_json_object`` defines the semantics of every booking field: strings come back unquoted,
other scalars, objects and arrays as compact JSON text, a repeated key resolves to its first
occurrence, and text that does not parse gives NULL. It re-parses the document for every
path, though, so reading the twenty-five booking fields that way parses each file 25 times.

The fast path parses each document with ``from_json`` into a struct whose leaves are strings
(non-string values come back as the same compact JSON text). ``from_json`` resolves a repeated key to
its *last* occurrence, so each document is also checked with the strict parser ``try_parse_json``,
which rejects repeated keys. One parser reads the document inside an object, the other inside an array,
so together they also tell that it is exactly one value. Only documents that pass both read from the
struct; the rare others are examined further and fall back to ``get_json_object``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from callcost.schemas import WEBHOOK_PATH

# Column holding the parse of a webhook document: struct(valid boolean, strict boolean, doc struct).
PARSED = "_parsed"
_BROKEN = "_broken"

# Path of the first answer; read from the answers array, not the struct.
_FIRST_ANSWER = "$.payload.questions_and_answers[0].answer"


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


# The parts of a webhook document the booking fields read, with string leaves.
WEBHOOK_DOCUMENT = StructType(
    _strings("created_at", "created_by", "event")
    + [
        StructField(
            "payload",
            StructType(
                _strings(
                    "email", "first_name", "last_name", "name", "status", "timezone",
                    "rescheduled", "uri", "cancel_url", "reschedule_url",
                )
                + [
                    StructField("questions_and_answers", ArrayType(StringType())),
                    StructField(
                        "tracking",
                        StructType(_strings("utm_campaign", "utm_source", "utm_medium", "utm_content", "utm_term")),
                    ),
                    StructField(
                        "scheduled_event",
                        StructType(_strings("uri", "name", "start_time", "end_time", "status", "event_type")),
                    ),
                ]
            ),
        )
    ]
)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Parser options for standard JSON: no single quotes, no NaN or Infinity as numbers.
STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def is_json(col: str | Column) -> Column:
    """True when the text is exactly one JSON value; NULL for a NULL text.

    The parser ignores what follows a value, so the text is read inside an array and inside an
    object: no text that closes one early, or adds members to it, also fits the other.
    """
    c = _c(col)
    in_array = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>", STANDARD_JSON)
    in_object = F.from_json(F.concat(F.lit('{"v":'), c, F.lit("}")), "map<string,string>", STANDARD_JSON)
    return F.when(c.isNotNull(), in_array.isNotNull() & in_object.isNotNull())


def json_path(col: str | Column, path: str) -> Column:
    """Value at ``path`` as text; NULL when absent, JSON null, or the text is not JSON."""
    return F.when(is_json(col), F.get_json_object(_c(col), path))


def parse_webhook(col: str | Column = "raw_json") -> Column:
    """A webhook document read by two parsers: ``struct(strict, doc)``.

    ``strict`` says that the text is one JSON value without repeated keys, which ``doc`` holds.
    """
    raw = _c(col)
    inside = StructType([StructField("v", WEBHOOK_DOCUMENT), StructField(_BROKEN, StringType())])
    member = F.from_json(F.concat(F.lit('{"v":'), raw, F.lit("}")), inside, STANDARD_JSON | {"columnNameOfCorruptRecord": _BROKEN})
    element = F.try_parse_json(F.concat(F.lit("["), raw, F.lit("]")))
    return F.transform(F.array(member), lambda m: F.struct(
        (m[_BROKEN].isNull() & element.isNotNull()).alias("strict"), m["v"].alias("doc")))


def with_parsed_webhook(df: DataFrame, col: str = "raw_json") -> DataFrame:
    """``df`` with the parse of its documents in column ``PARSED``.

    The parse is produced by a generator (``explode`` of a one-element array), which Catalyst
    does not inline into filters above it, so a filter on a booking field does not parse the
    document a second time.
    """
    parsed = df.select("*", F.explode(parse_webhook(col)).alias("_read"))
    valid = F.col("_read.strict") | F.coalesce(is_json(col), F.lit(False))
    return parsed.select(*df.columns, F.struct(
        valid.alias("valid"), F.col("_read.strict").alias("strict"), F.col("_read.doc").alias("doc")).alias(PARSED))


def _from_struct(path: str, parsed: str) -> Column:
    if path == _FIRST_ANSWER:
        first = F.try_element_at(F.col(f"{parsed}.doc.payload.questions_and_answers"), F.lit(1))
        return F.get_json_object(first, "$.answer")
    return F.col(f"{parsed}.doc." + path.removeprefix("$."))


def webhook_field(name: str, col: str | Column = "raw_json", parsed: str | None = None) -> Column:
    """One booking field of a webhook document, named as in webhook_flat.

    With ``parsed`` (the column added by ``with_parsed_webhook``) the field is read from the
    single parse; otherwise from the text.
    """
    path = WEBHOOK_PATH[name]
    if parsed is None:
        return json_path(col, path).alias(name)
    fast = _from_struct(path, parsed)
    valid, strict = F.col(f"{parsed}.valid"), F.col(f"{parsed}.strict")
    return F.when(valid & strict, fast).when(valid, F.get_json_object(_c(col), path)).alias(name)


def flatten_json(df: DataFrame, col: str, paths: dict[str, str], keep: Iterable[str] = ()) -> DataFrame:
    """Extract ``{name: JSON path}`` from a text column as string columns (path semantics)."""
    return df.select(*keep, *[json_path(col, path).alias(name) for name, path in paths.items()])


def webhook_fields(
    names: Iterable[str], col: str | Column = "raw_json", parsed: str | None = None
) -> list[Column]:
    return [webhook_field(n, col, parsed) for n in names]


def is_json_object(col: str | Column) -> Column:
    """True when the text is a JSON object (its keys can be listed), False otherwise."""
    return F.json_object_keys(_c(col)).isNotNull() & is_json(col)
