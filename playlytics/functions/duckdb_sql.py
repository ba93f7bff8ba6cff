"""DuckDB expressions that state the event-time rules in plain SQL.

The analytic queries keep DuckDB statements beside their code as an independent
statement of what they return; these fragments spell out the shared time rules once.
"""

# ISO-8601 text -> naive UTC timestamp, NULL for any other text.
_ISO = (r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?")
_ZONE = r"(Z|[+-]\d{2}:\d{2})$"


def iso_ts(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '{_ISO}') THEN make_timestamp(epoch_us("
            f"try_cast(CASE WHEN regexp_matches({c}, '{_ZONE}') THEN {c} ELSE {c} || 'Z' END"
            f" AS TIMESTAMPTZ))) END)")


def iso_date(c: str) -> str:
    return f"CAST({iso_ts(c)} AS DATE)"


def epoch_ts(c: str) -> str:
    return (f"(CASE WHEN {c} BETWEEN -62135596800 AND 253402300799 "
            f"THEN make_timestamp({c} * 1000000) END)")


def epoch_date(c: str) -> str:
    return f"CAST({epoch_ts(c)} AS DATE)"


def device_norm(c: str = "device_type") -> str:
    return f"trim(lower({c}), ' ')"


def unicode_stripped(c: str) -> str:
    space = r"[\s\v\p{Z}\x{85}]"
    return f"regexp_replace({c}, '^{space}+|{space}+$', '', 'g')"


# Stream records: text without surrounding white space, and whether it is one object.
def stripped(c: str = "data") -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def one_object(t: str = "t") -> str:
    return f"(CASE WHEN json_valid({t}) THEN json_type({t}) = 'OBJECT' ELSE false END)"


def text_field(t: str, name: str) -> str:
    """A field as text (numbers as their decimal text), as Spark reads a string field."""
    return f"json_extract_string({t}, '$.{name}')"


def long_field(t: str, name: str) -> str:
    """A field as bigint when it holds a JSON integer, else NULL."""
    return (f"(CASE WHEN json_type({t}, '$.{name}') IN ('BIGINT', 'UBIGINT') "
            f"THEN try_cast(json_extract_string({t}, '$.{name}') AS BIGINT) END)")


def has_key(t: str, name: str) -> str:
    return f"list_contains(json_keys({t}), '{name}')"


def record_time(t: str = "t") -> str:
    """ISO event_timestamp when that field is present, else epoch-seconds event_ts."""
    return (f"(CASE WHEN {has_key(t, 'event_timestamp')} THEN {iso_ts(text_field(t, 'event_timestamp'))}"
            f" ELSE {epoch_ts(long_field(t, 'event_ts'))} END)")


def conformed_id(t: str, name: str, prefix: str) -> str:
    """Id as text; a JSON integer n becomes prefix || n."""
    return (f"(CASE WHEN json_type({t}, '$.{name}') IN ('BIGINT', 'UBIGINT') "
            f"THEN '{prefix}' || json_extract_string({t}, '$.{name}') "
            f"ELSE {text_field(t, name)} END)")


# Usable stream records with conformed ids and event time, as a FROM-able subquery. Every
# JSON function sits behind the one-object test, whatever order the planner picks.
def conformed_records() -> str:
    t = "t"

    def guard(expr: str) -> str:
        return f"CASE WHEN one THEN {expr} END"

    return (f"(SELECT sequence_number, arrival_ts,"
            f" {guard(conformed_id(t, 'user_id', 'user_'))} AS user_id,"
            f" {guard(conformed_id(t, 'title_id', 'title_'))} AS title_id,"
            f" {guard(text_field(t, 'event_type'))} AS event_type,"
            f" {guard(text_field(t, 'device_type'))} AS device_type,"
            f" {guard(record_time(t))} AS event_ts"
            f" FROM (SELECT *, {one_object(t)} AS one FROM"
            f" (SELECT *, {stripped()} AS t FROM stream_records)) WHERE one)")
