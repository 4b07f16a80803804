"""SQL builders that operate on raw JSON text, for the rare payloads that Spark's parsers reject or would alter.

Each function takes a SQL string expression and returns SQL. All quantifiers are possessive to avoid regex recursion.
"""

from __future__ import annotations

STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
NUMBER_PATTERN = r"-?\d[\d.eE+-]*+"

# The parsers reject 1,000 levels of nesting and numbers with 1,000 digits.
_PARSER_LIMIT_THRESHOLD = 990
_MAX_NESTING_DEPTH = 64


def may_exceed_parser_limits(text: str) -> str:
    """Check whether the text has enough brackets or digits that the parsers may reject it even if well-formed."""
    limit = _PARSER_LIMIT_THRESHOLD
    return rf"(regexp_count({text}, r'[\[{{]') > {limit} OR {text} RLIKE r'[\d.eE+-]{{{limit}}}')"


def truncate_to_parser_limits(text: str) -> str:
    """Empty deeply nested containers and round overlong numbers. Malformed input never becomes well-formed.

    The accumulator's `read` field holds the output, with a control character (illegal in JSON) before each
    unclosed bracket. A deep container is validated when it closes, after its children have been emptied.
    """
    tokens = rf"""regexp_extract_all({text}, r'(?s){STRING_PATTERN}|{NUMBER_PATTERN}|[^"\d\[\]{{}}-]++|.', 0)"""
    is_long_number = rf"length(token) > {_PARSER_LIMIT_THRESHOLD} AND token RLIKE r'^-?(0|[1-9]\d*+)(\.\d++)?([eE][+-]?\d++)?$'"
    container = "substring_index(so_far.read, chr(1), -1)"
    prefix = f"substring(so_far.read, 1, length(so_far.read) - length({container}) - 1)"
    closed_container = f"""CASE WHEN so_far.depth <= {_MAX_NESTING_DEPTH} THEN {container} || token
        WHEN try_parse_json({container} || token) IS NULL THEN '!' ELSE substring({container}, 1, 1) || token END"""
    merge_sql = f"""named_struct(
        'depth', so_far.depth + int(token IN ('[', '{{')) - int(token IN (']', '}}')),
        'read', CASE WHEN contains(token, chr(1)) THEN NULL
            WHEN token IN ('[', '{{') THEN so_far.read || chr(1) || token
            WHEN token IN (']', '}}') THEN IF(so_far.depth > 0, {prefix} || {closed_container}, NULL)
            WHEN {is_long_number} THEN so_far.read || replace(string(double(token)), 'Infinity', '1e999')
            ELSE so_far.read || token END)"""
    return f"aggregate({tokens}, named_struct('depth', 0, 'read', ''), (so_far, token) -> {merge_sql}).read"


def may_lose_precision(text: str) -> str:
    """Check whether the text may contain a number that exceeds the precision or range of a double."""
    return rf"{text} RLIKE r'\d(?:[\d.]{{16}}|[eE][+-]?\d{{3}})'"


def extract_raw_member(text: str, key: str) -> str:
    """Extract the raw number, array or object at a top-level key of a well-formed object, in minified form.

    The text is scanned in chunks that each end in a bracket. For duplicate keys, the last value is used.
    """
    key_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key)
    value_start = rf"""regexp_extract(piece, r'(?s)^(?:.*,)?\s*+"{key_pattern}"\s*+:\s*+([\[{{]|{NUMBER_PATTERN})', 1)"""
    merge_sql = f"""named_struct(
        'depth', so_far.depth + IF(endswith(piece, '[') OR endswith(piece, '{{'), 1, -1),
        'inside', IF(so_far.depth = 1, {value_start} IN ('[', '{{'), so_far.inside),
        'found', IF(so_far.depth = 1, IF({value_start} = '', so_far.found, {value_start}),
                    IF(so_far.inside, so_far.found || piece, so_far.found)))"""
    chunks = rf"""regexp_extract_all({text}, r'\G(?:[^"\[\]{{}}]++|{STRING_PATTERN})*+[\[\]{{}}]', 0)"""
    final_state = f"aggregate({chunks}, named_struct('depth', 0, 'inside', false, 'found', ''), (so_far, piece) -> {merge_sql})"
    return rf"regexp_replace({final_state}.found, r'({STRING_PATTERN})|\s++', '$1')"


def mask_json_values(text: str) -> str:
    """Minify well-formed JSON, replacing every string value with an empty string and every number with 0."""
    strings_masked = rf"""regexp_replace({text}, r'({STRING_PATTERN})\s*+(:)|(?=(")){STRING_PATTERN}|\s++', '$1$2$3$3')"""
    return rf"""regexp_replace({strings_masked}, r'\G((?:[^"\d-]++|{STRING_PATTERN})*+){NUMBER_PATTERN}', r'$1\0')"""
