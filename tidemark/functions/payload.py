"""Payload checks and conversions, all as built-in Spark expressions.

A payload is the UTF-8 text of one JSON object such as
``{"message": 1, "uid":"0f1e2d3c-4b5a-4697-8897-a6b5c4d3e2f1"}``. The parser is
lenient in the ways producers are: names may be unquoted, names and strings may
be single-quoted, other members are ignored and a repeated name keeps its last
value. It is strict where a consumer would otherwise mis-read data: the text
must hold exactly one object, ``message`` must be a 64-bit integer (a quoted
integer counts) and ``uid`` must be a string or a number.

The verdict of a payload is the first reason that applies:

``null_value``   the record has no value (a tombstone);
``bad_encoding`` the bytes are not valid UTF-8;
``empty``        the text is empty or white space;
``malformed``    the text is not one such JSON object;
``missing_uid``  the object has no ``uid`` or a null one;
and null for a valid payload.

The JSON parse runs once per row, inside :func:`with_payload`; everything else
reads its result. Spark's JSON reader stops after the first value, so the text
is parsed as the first element of a JSON array whose second and last element
holds the text's hash: only if that is found there did the reader get through
the whole text, and the text was a single value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.config import SCORE_FACTOR

NULL_VALUE = "null_value"
BAD_ENCODING = "bad_encoding"
EMPTY = "empty"
MALFORMED = "malformed"
MISSING_UID = "missing_uid"
# Reasons in the order they are tested.
REASONS = [NULL_VALUE, BAD_ENCODING, EMPTY, MALFORMED, MISSING_UID]

# Both members are read as text: a string member as its value, any other JSON
# value as its JSON text. ``message`` is then checked as an integer (7 and "7"
# alike). A ``uid`` whose text could be a boolean, object or array is parsed a
# second time as a variant, only on those rows, to learn its JSON type.
_WRAPPED_SCHEMA = "array<struct<message: string, uid: string, end: string>>"
_UID_TYPE_SCHEMA = "array<struct<uid: variant>>"
_JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}
_INTEGER = r"^-?[0-9]+\z"
# The producer's own forms, spaced or compact: an integer that fits 64 bits and
# a uid free of quotes, backslashes and control characters, so that the text
# between the quotes is the uid itself. Such payloads are read with string
# functions; any other text goes through the JSON parser.
_PRODUCER_FORM = r'^\{"message": ?-?(?:0|[1-9][0-9]{0,17}), ?"uid":"[^"\\\x00-\x1f]*"\}\z'


def payload_text(value: Column) -> Column:
    """The value bytes as text; invalid UTF-8 is kept as replacement characters."""
    return value.cast("string")


def with_payload(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``raw``, ``reason``, ``message`` and ``uid`` read from the column ``value``.

    ``raw`` is the text, null for a null value or invalid UTF-8. ``message`` and
    ``uid`` are set for valid payloads; for ``missing_uid`` only ``message``.

    The JSON reader runs only for payloads not in the producer's own form, and
    in a projection of its own: Spark evaluates it outside generated code,
    which would otherwise take the checks around it along.
    """
    text = F.col("_tm_text")
    step = (df.withColumn("_tm_text", payload_text(F.col(value)))
            .withColumn("_tm_utf8", F.is_valid_utf8(text))
            .withColumn("_tm_fast", F.col("_tm_utf8") & text.rlike(_PRODUCER_FORM)))
    slow = F.col("_tm_utf8") & ~F.col("_tm_fast")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"end":"'), F.md5(text), F.lit('"}]'))
    parsed = F.when(slow, F.from_json(wrapped, _WRAPPED_SCHEMA, _JSON_OPTIONS))
    parsed_uid = F.get(parsed, 0)["uid"]
    maybe_other = parsed_uid.isin("true", "false") | parsed_uid.startswith("{") | parsed_uid.startswith("[")
    uid_type = F.schema_of_variant(F.get(F.from_json(wrapped, _UID_TYPE_SCHEMA, _JSON_OPTIONS), 0)["uid"])
    # A value that can't be read as a variant, such as an object that repeats a name, is no string or number either.
    other = F.when(maybe_other, F.coalesce((uid_type == "BOOLEAN") | uid_type.startswith("OBJECT")
                                           | uid_type.startswith("ARRAY"), F.lit(True)))
    # Both parses in one projection, which Spark leaves outside generated code.
    step = step.withColumns({"_tm_parsed": parsed, "_tm_other": other})
    member = F.get(F.col("_tm_parsed"), 0)
    uid_text = member["uid"]
    message_text = member["message"]
    message = F.when(message_text.rlike(_INTEGER), message_text.try_cast("bigint"))
    fast = F.col("_tm_fast")
    fast_message = F.trim(F.substring_index(F.substring_index(text, ",", 1), ":", -1)).cast("bigint")
    after_uid = F.substring_index(text, '"uid":"', -1)
    fast_uid = F.substr(after_uid, F.lit(1), F.length(after_uid) - 2)
    reason = (
        F.when(F.col(value).isNull(), F.lit(NULL_VALUE))
        .when(~F.col("_tm_utf8"), F.lit(BAD_ENCODING))
        .when(fast, F.lit(None).cast("string"))
        .when(text.rlike(r"^\s*$"), F.lit(EMPTY))
        .when(F.coalesce(F.size("_tm_parsed") != 2, F.lit(True)) | member.isNull()
              | ~F.get(F.col("_tm_parsed"), 1)["end"].eqNullSafe(F.md5(text))
              | (message_text.isNotNull() & message.isNull())
              | F.coalesce(F.col("_tm_other"), F.lit(False)), F.lit(MALFORMED))
        .when(uid_text.isNull(), F.lit(MISSING_UID))
    )
    readable = F.col("reason").isNull() | (F.col("reason") == MISSING_UID)
    return (step.withColumn("reason", reason)
            .withColumn("raw", F.when(F.col("reason").isNull() | ~F.col("reason").isin(NULL_VALUE, BAD_ENCODING),
                                      text))
            .withColumn("message", F.when(fast, fast_message).when(readable, message))
            .withColumn("uid", F.when(fast, fast_uid).when(F.col("reason").isNull(), uid_text))
            .drop("_tm_text", "_tm_utf8", "_tm_fast", "_tm_parsed", "_tm_other"))


def is_valid(reason: str = "reason") -> Column:
    """True for rows whose payload verdict is valid."""
    return F.col(reason).isNull()


def keep_valid(df: DataFrame, reason: str = "reason") -> DataFrame:
    """Rows whose ``reason`` is null.

    The test runs inside a generator rather than a ``filter``: Catalyst pushes a
    filter below the projection that parses the payload and would then repeat
    the parse for every row. A row becomes an array of itself when valid and a
    null array otherwise, which yields no row.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(F.col(reason).isNull(), F.array(row))))


def lead_byte_score(uid: Column, factor: int | Column = SCORE_FACTOR) -> Column:
    """``factor`` times the number of bytes of the UTF-8 uid equal to its first byte.

    Decoding the UTF-8 bytes as ISO-8859-1 maps each byte to one character, so
    the count is a length difference after removing the first character. An
    empty uid scores 0.
    """
    b = F.decode(F.encode(uid, "UTF-8"), "ISO-8859-1")
    matches = F.length(b) - F.length(F.replace(b, F.substring(b, 1, 1), F.lit("")))
    factor_col = factor if isinstance(factor, Column) else F.lit(factor)
    return factor_col.cast("bigint") * matches.cast("bigint")


# Characters a canonical JSON string escapes with a short form.
_SHORT_ESCAPES = [("\\", "\\\\"), ('"', '\\"'), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"),
                  ("\b", "\\b"), ("\f", "\\f")]
# Characters escaped as \uXXXX: the other control characters, the two line
# separators, and the HTML-sensitive < > & = and apostrophe.
_UNICODE_ESCAPED = ([chr(c) for c in range(0x20) if chr(c) not in "\t\n\r\b\f"]
                    + ["\u2028", "\u2029", "<", ">", "&", "=", "'"])
_NEEDS_ESCAPE = "[\\x00-\\x1f\"\\\\<>&='\\u2028\\u2029]"


def json_string_body(s: Column) -> Column:
    """``s`` escaped for the inside of a canonical JSON string literal."""
    escaped = s
    for ch, rep in _SHORT_ESCAPES:
        escaped = F.replace(escaped, F.lit(ch), F.lit(rep))
    for ch in _UNICODE_ESCAPED:
        escaped = F.replace(escaped, F.lit(ch), F.lit("\\u%04x" % ord(ch)))
    return F.when(s.rlike(_NEEDS_ESCAPE), escaped).otherwise(s)


def canonical_json(message: Column, uid: Column) -> Column:
    """Compact JSON of a message: ``{"message":M,"uid":"U"}``, message left out when null."""
    body = F.concat(F.lit('"uid":"'), json_string_body(uid), F.lit('"}'))
    return F.when(message.isNull(), F.concat(F.lit("{"), body)).otherwise(
        F.concat(F.lit('{"message":'), message.cast("string"), F.lit(","), body))


def wire_format(message: Column, uid: Column) -> Column:
    """The producer's payload text: ``{"message": M, "uid":"U"}``, uid unescaped."""
    m = F.coalesce(message.cast("string"), F.lit("null"))
    return F.concat(F.lit('{"message": '), m, F.lit(', "uid":"'), uid, F.lit('"}'))
