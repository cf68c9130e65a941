"""Handle valid JSON that exceeds Spark's parser limits on nesting depth or token length.

The parser reports limit violations as syntax errors. The few long inputs that it rejects are
therefore revalidated token by token, and the valid ones are truncated to fit the limits.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_NESTING_DEPTH = 100

# Documents, numbers, field names and strings below these lengths are within the parser limits.
_SAFE_TEXT = 1000
_SAFE_NUMBER = 900
_SAFE_NAME = 40_000
_SAFE_STRING = 4_000_000
_TOKEN = (
    r'\G[ \t\r\n]*+("(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
    r"|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null|[\[\]{}:,])"
)
# JSON parse table: expected symbol -> next token -> symbols that replace it on the stack.
# V is a value, K a key and C its colon; A and O follow an opening bracket, L and M follow an item.
_GRAMMAR = {
    "V": {'"': "", "0": "", "[": "A", "{": "O"},
    "A": {"]": "", '"': "L", "0": "L", "[": "AL", "{": "OL"},
    "L": {"]": "", ",": "VL"},
    "O": {"}": "", '"': "CVM"},
    "M": {"}": "", ",": "KCVM"},
    "K": {'"': ""},
    "C": {":": ""},
}


def truncate_to_parser_limits(column_name: str) -> Column:
    """Truncate valid JSON that exceeds the parser limits, leaving other values unchanged.

    Containers at ``MAX_NESTING_DEPTH`` are emptied and long numbers are rounded to doubles. Field
    names of 40,000+ and strings of 4,000,000+ characters are replaced by their SHA-256.
    """
    return F.expr(_build_truncation_sql(f"`{column_name}`"))


@cache
def _build_truncation_sql(text: str) -> str:
    transitions = ", ".join(
        f"'{symbol}{token_type}', '{next_symbols}'"
        for symbol, rules in _GRAMMAR.items()
        for token_type, next_symbols in rules.items()
    )
    token_type = "if(contains('\"[]{}:,', left(token, 1)), left(token, 1), '0')"
    is_valid = f"""
        regexp_replace({text}, r'{_TOKEN}', '') NOT RLIKE r'[^ \\t\\r\\n]'
        AND aggregate(tokens, 'V', (stack, token) ->
            try_element_at(map({transitions}), left(stack, 1) || {token_type}) || substring(stack, 2)) = ''"""
    # Alternating start and end positions of the token ranges nested beyond the maximum depth.
    cut_positions = f"""
        aggregate(tokens, (0 AS seen, 0 AS depth, array()::array<int> AS cuts), (s, token) ->
            (s.seen + 1 AS seen,
            s.depth + int(token IN ('[', '{{')) - int(token IN (']', '}}')) AS depth,
            CASE WHEN token IN ('[', '{{') AND s.depth = {MAX_NESTING_DEPTH - 1}
                THEN array_append(s.cuts, s.seen + 1)
            WHEN token IN (']', '}}') AND s.depth = {MAX_NESTING_DEPTH}
                THEN array_append(s.cuts, s.seen)
            ELSE s.cuts END AS cuts)).cuts"""
    truncated_tokens = f"""
        transform(tokens, (token, place) -> CASE
            WHEN size(filter(cuts, cut -> cut <= place)) % 2 = 1 THEN ''
            WHEN length(token) < {_SAFE_NUMBER} THEN token
            WHEN left(token, 1) != '"' THEN replace(string(double(token)), 'Infinity', '1e999')
            WHEN length(token) < if(get(tokens, place + 1) = ':', {_SAFE_NAME}, {_SAFE_STRING})
                THEN token
            ELSE '"' || sha2(token, 256) || '"' END)"""
    truncated_json = _let("cuts", cut_positions, f"array_join({truncated_tokens}, '')")
    tokens = f"regexp_extract_all({text}, r'{_TOKEN}', 1)"
    return f"""
        if(octet_length({text}) >= {_SAFE_TEXT} AND try_parse_json('[[' || {text} || ']]') IS NULL,
            {_let("tokens", tokens, f"if({is_valid}, {truncated_json}, {text})")}, {text})"""


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"
