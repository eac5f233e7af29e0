"""The payload verdict stated in DuckDB SQL, for checking the Spark jobs against.

The statement reads the text of a flat JSON object with a regular grammar:
names double-quoted, single-quoted or bare; values strings, numbers,
``true``, ``false`` or ``null``. It then applies the verdict rules of
:mod:`tidemark.functions.payload` to the last ``message`` and ``uid`` members.
Objects with nested members are outside this grammar; the log tables hold
none, and the Spark parser is the one that handles them.

``PAYLOAD_VERDICTS_SQL`` is a CTE body over ``log_records`` giving one row per
distinct record: topic, partition, offset, timestamp, value, raw, reason,
message, uid.
"""

_WS = r"[ \t\n\r]*"
_DQ = r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*"'
_SQ = r"'(?:[^'\\\x00-\x1f]|\\(?:['\"\\/bfnrt]|u[0-9a-fA-F]{4}))*'"
_IDENT = r"[A-Za-z_$][A-Za-z0-9_$]*"
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_NAME = f"(?:{_DQ}|{_SQ}|{_IDENT})"
_SCALAR = f"(?:{_DQ}|{_SQ}|{_NUMBER}|true|false|null)"
_MEMBER = f"({_NAME}){_WS}:{_WS}({_SCALAR})"
_OBJECT = f"^{_WS}\\{{{_WS}(?:{_MEMBER}(?:{_WS},{_WS}{_MEMBER})*)?{_WS}\\}}{_WS}$"


def _q(pattern: str) -> str:
    """A SQL string literal of a regular expression."""
    return "'" + pattern.replace("'", "''") + "'"


def _decoded(token: str) -> str:
    """SQL decoding a JSON string token (either quote style) or returning a bare token as is."""
    sq_as_dq = (f"'\"' || replace(replace(substr({token}, 2, length({token}) - 2), '\\''', ''''), '\"', '\\\"') "
                f"|| '\"'")
    return (f"CASE WHEN starts_with({token}, '\"') THEN json_extract_string({token}, '$') "
            f"WHEN starts_with({token}, '''') THEN json_extract_string({sq_as_dq}, '$') "
            f"ELSE {token} END")


_VERDICT_STEPS = f"""
txt AS (SELECT *, TRY(decode(value)) AS t FROM src),
parsed AS (
  SELECT *, regexp_matches(t, {_q(_OBJECT)}) AS is_obj,
         list_transform(regexp_extract_all(t, {_q(_MEMBER)}),
                        lambda m: {{'name': {_decoded(f"regexp_extract(m, {_q(_MEMBER)}, 1)")},
                              'val': regexp_extract(m, {_q(_MEMBER)}, 2)}}) AS members
  FROM txt),
picked AS (
  SELECT *, list_filter(members, lambda x: x.name = 'message')[-1].val AS m_tok,
         list_filter(members, lambda x: x.name = 'uid')[-1].val AS u_tok
  FROM parsed),
typed AS (
  SELECT *,
    CASE WHEN m_tok IS NULL OR m_tok = 'null' THEN NULL
         WHEN regexp_matches(m_tok, '^-?[0-9]+$') THEN TRY_CAST(m_tok AS BIGINT)
         WHEN starts_with(m_tok, '"') OR starts_with(m_tok, '''') THEN
           CASE WHEN regexp_matches({_decoded("m_tok")}, '^-?[0-9]+$') THEN TRY_CAST({_decoded("m_tok")} AS BIGINT) END
    END AS m_val,
    CASE WHEN u_tok IS NULL OR u_tok = 'null' THEN NULL
         WHEN u_tok IN ('true', 'false') THEN NULL
         ELSE {_decoded("u_tok")} END AS u_val
  FROM picked),
verdicts AS (
  SELECT {{columns}}
    CASE WHEN value IS NULL OR t IS NULL THEN NULL ELSE t END AS raw,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN t IS NULL THEN 'bad_encoding'
         WHEN regexp_matches(t, '^[ \\t\\n\\x0b\\f\\r]*$') THEN 'empty'
         WHEN NOT is_obj THEN 'malformed'
         WHEN m_tok IS NOT NULL AND m_tok <> 'null' AND m_val IS NULL THEN 'malformed'
         WHEN u_tok IN ('true', 'false') THEN 'malformed'
         WHEN u_val IS NULL THEN 'missing_uid'
    END AS reason,
    m_val AS message, u_val AS uid
  FROM typed)
"""


def verdicts_cte(source: str, columns: list[str]) -> str:
    """CTEs ending in ``verdicts``: ``columns`` of ``source`` (a SELECT with a ``value`` blob) and the verdict."""
    cols = "".join(f"{c}, " for c in columns)
    return f"src AS ({source}),\n" + _VERDICT_STEPS.strip().replace("{columns}", cols)


PAYLOAD_VERDICTS_SQL = verdicts_cte('SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM log_records',
                                    ["topic", '"partition"', '"offset"', '"timestamp"', "value"])


def with_verdicts(select_sql: str) -> str:
    """A full statement: the verdict CTEs followed by ``select_sql`` reading ``verdicts``."""
    return "WITH " + PAYLOAD_VERDICTS_SQL + "\n" + select_sql


def ms_sql(col: str = '"timestamp"') -> str:
    """Epoch milliseconds of a timestamp column, rounded down."""
    return f"CAST(floor(epoch_us({col}) / 1000) AS BIGINT)"


def bucket_sql(size_ms: int, col: str = '"timestamp"') -> str:
    """Start of the epoch-aligned bucket of ``size_ms`` holding the timestamp."""
    ms = ms_sql(col)
    return f"({ms} - ((({ms}) % {size_ms}) + {size_ms}) % {size_ms})"


_SHORT = [("\\", "\\\\"), ('"', '\\"'), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"), ("\b", "\\b"), ("\f", "\\f")]
_UNICODE = ([c for c in range(0x20) if chr(c) not in "\t\n\r\b\f"]
            + [0x2028, 0x2029] + [ord(c) for c in "<>&='"])


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def json_body_sql(col: str) -> str:
    """SQL escaping a string column for the inside of a canonical JSON string."""
    expr = col
    for ch, rep in _SHORT:
        expr = f"replace({expr}, chr({ord(ch)}), {_lit(rep)})"
    for code in _UNICODE:
        expr = f"replace({expr}, chr({code}), {_lit('\\u%04x' % code)})"
    return expr


def canonical_sql(message: str, uid: str) -> str:
    body = f"'\"uid\":\"' || {json_body_sql(uid)} || '\"}}'"
    return (f"CASE WHEN {message} IS NULL THEN '{{' || {body} "
            f"ELSE '{{\"message\":' || CAST({message} AS VARCHAR) || ',' || {body} END")


def score_sql(uid: str, factor: int = 10_000) -> str:
    """Factor times the bytes of the UTF-8 uid equal to its first byte, by hex pairs."""
    h = f"hex(encode({uid}))"
    return (f"CAST({factor} * len(list_filter(regexp_extract_all({h}, '..'), lambda p: p = left({h}, 2))) "
            f"AS BIGINT)")


def report_sql(keys: list[str] | None = None, order: str = '"timestamp", topic, "partition", "offset"',
               window_ms: int = 10_000, where: str = "reason IS NULL", source: str = "verdicts") -> str:
    """SELECT of window report rows per window and ``keys`` over ``source``."""
    keys = keys or []
    part = ", ".join(["window_start_ms", *keys])
    key_cols = "".join(f", {k}" for k in keys)
    return f"""
, v AS (SELECT *, {ms_sql()} AS ms, {bucket_sql(window_ms)} AS window_start_ms FROM {source} WHERE {where})
, ranked AS (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS rn,
                    count(*) OVER (PARTITION BY {part}) AS cnt FROM v)
SELECT window_start_ms, CAST({window_ms} AS BIGINT) AS expected_ms, CAST(cnt AS BIGINT) AS message_count,
       raw AS first_raw, {canonical_sql("message", "uid")} AS first_json, {score_sql("uid")} AS first_score,
       window_start_ms + {window_ms} - ms AS first_age_ms{key_cols}
FROM ranked WHERE rn = 1
"""
