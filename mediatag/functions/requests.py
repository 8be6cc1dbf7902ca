r"""Reading and validating request bodies.

A body is accepted when it is one JSON object holding ``video_id`` as a JSON
integer in signed 64-bit range and a non-null ``video_url``. White space around
the object and any text after it are ignored; keys are case-sensitive; a
repeated key takes its last value; other keys are ignored; a URL that is not a
JSON string is kept as its JSON text, without white space between its tokens.

Nearly every body is read by ``from_json`` with the two fields as BIGINT and
STRING. That reading is not enough for a body it calls corrupt (which may just
hold an earlier ``video_id`` of another type, or values nested too deep to be
written back as text) and for a URL that may be a number or a nested value,
whose text it rewrites (``1.50`` as ``1.5``). Those few bodies are checked and
then scanned token by token. Neither the check nor the scan keeps a stack, so
no depth of nesting can exhaust that of the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mediatag.schemas import CORRUPT_COLUMN, REQUEST_BODY

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # Keys that a request does not need may hold anything, however long or deep.
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
}

# Reasons for quarantining a message, in the order they are tested.
MALFORMED = "malformed"
MISSING_VIDEO_ID = "missing_video_id"
MISSING_VIDEO_URL = "missing_video_url"
REASONS = (MALFORMED, MISSING_VIDEO_ID, MISSING_VIDEO_URL)

# A JSON text cut into strings, single punctuation marks and the runs between.
# The possessive repeats keep the matcher from recursing on long strings.
STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
TOKENS = rf'(?s){STRING}|[\[\]{{}},:]|[^"\[\]{{}},:]++'
SPACE_OUTSIDE_STRINGS = rf"(?s)({STRING})|\s++"
INTEGER = "^-?[0-9]+$"


def parse_body(body: Column | str) -> Column:
    """The body as ``struct<video_id bigint, video_url string, _corrupt_record>``."""
    return F.from_json(F.col(body) if isinstance(body, str) else body, REQUEST_BODY, JSON_OPTIONS)


def needs_scan(parsed: Column) -> Column:
    """Whether ``parse_body`` may have read a body wrongly: it calls it corrupt, or
    the URL starts like a number, an array or an object."""
    first = F.ascii(parsed.getField("video_url"))
    return parsed.getField(CORRUPT_COLUMN).isNotNull() | F.coalesce(
        first.between(ord("-"), ord("9")) | first.isin(ord("["), ord("{")), F.lit(False))


OPENING, CLOSING = "('{', '[')", "('}', ']')"
OPTIONS_SQL = "map({})".format(", ".join(f"'{name}', '{value}'" for name, value in JSON_OPTIONS.items()))


def _unquoted(token: str) -> str:
    """SQL for the characters that a JSON string stands for."""
    return f"""from_json(concat('{{"s":', {token}, '}}'), 's string', {OPTIONS_SQL}).s"""


def _value(text: str, name: str) -> str:
    """SQL for the JSON text of a key's last value, from the end state of the scan."""
    return f"""if(s.{name}_length > 0, regexp_replace(
        substring({text}, s.{name}_begin, s.{name}_length), r'{SPACE_OUTSIDE_STRINGS}', '$1'), NULL)"""


def scan_body(column: str) -> Column:
    """The request in a body, token by token; NULL unless the body is one object.

    One pass over the tokens counts how deep it is and remembers where the last
    values of the two keys begin and how long they are. Behind the object the
    depth stays below zero. It is one SQL text, as that many column calls would
    take longer to build than a small table to read.
    """
    text = f"if(from_json({column}, '{CORRUPT_COLUMN} string', {OPTIONS_SQL}).{CORRUPT_COLUMN} IS NULL, {column}, NULL)"
    places = ", ".join(f"""
        '{name}_begin', if({ends}, s.begin, s.{name}_begin),
        '{name}_length', if({ends}, s.at - s.begin, s.{name}_length)"""
                       for name in ("video_id", "video_url")
                       for ends in [f"s.depth = 1 AND token IN (',', '}}', ']') AND s.key = '{name}'"])
    return F.expr(f"""aggregate(
      regexp_extract_all({text}, r'{TOKENS}', 0),
      named_struct('at', 1, 'depth', 0, 'before_key', true, 'key', '', 'begin', 0,
                   'video_id_begin', 0, 'video_id_length', 0, 'video_url_begin', 0, 'video_url_length', 0),
      (s, token) -> named_struct(
        'at', s.at + length(token),
        'depth', CASE WHEN s.depth < 0 OR s.depth = 1 AND token IN {CLOSING} THEN -1
                      WHEN token IN {OPENING} THEN s.depth + 1
                      WHEN token IN {CLOSING} THEN s.depth - 1 ELSE s.depth END,
        'before_key', if(s.depth = 1 AND token IN (':', ','), token = ',', s.before_key),
        'key', CASE WHEN NOT (s.depth = 1 AND s.before_key AND startswith(token, '"')) THEN s.key
                    WHEN contains(token, r'\') THEN {_unquoted("token")} ELSE btrim(token, '"') END,
        'begin', if(s.depth = 1 AND s.before_key AND token = ':', s.at + 1, s.begin),
        {places}),
      s -> transform(array(named_struct('id', {_value(column, "video_id")}, 'url', {_value(column, "video_url")})),
        v -> named_struct(
          'has_id', coalesce(v.id <> 'null', false),
          'video_id', if(v.id RLIKE '{INTEGER}', try_cast(v.id AS BIGINT), NULL),
          'video_url', CASE WHEN startswith(v.url, '"') THEN {_unquoted("v.url")}
                            WHEN v.url <> 'null' THEN v.url END))[0])""")


def request_of(parsed: Column, scanned: Column) -> Column:
    """``struct<has_id, video_id, video_url>`` of a body, NULL if it is malformed.

    ``has_id`` tells whether ``video_id`` has a value at all; the id itself is
    NULL unless that is a JSON integer in range.
    """
    plain = F.struct(
        parsed.getField("video_id").isNotNull().alias("has_id"),
        parsed.getField("video_id").alias("video_id"), parsed.getField("video_url").alias("video_url"))
    return F.when(scanned.isNotNull(), scanned).when(
        parsed.isNotNull() & parsed.getField(CORRUPT_COLUMN).isNull(), plain)


def rejection_reason(request: Column) -> Column:
    """First reason that applies to a body read by ``request_of``, NULL for a valid request."""
    return (
        F.when(request.isNull(), F.lit(MALFORMED))
        .when(~request.getField("has_id"), F.lit(MISSING_VIDEO_ID))
        .when(request.getField("video_id").isNull(), F.lit(MALFORMED))
        .when(request.getField("video_url").isNull(), F.lit(MISSING_VIDEO_URL))
    )
