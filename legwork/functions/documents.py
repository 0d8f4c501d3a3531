"""Parse a column of complete JSON or CSV documents into records."""

from collections.abc import Sequence

_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_FRACTION_AFTER_KEY = (
    r'("(?<=\w")\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?)'
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CSV_RECORD = rf'(?:[^"\r\n]++|(?<![^,\r\n])"{_QUOTED_TEXT}"?|")++'
_CSV_FIELD = rf',((?:"{_QUOTED_TEXT}"?)?+[^,]*+)'


def _parse_strict_json(
    body: str, json_type: str, sentinel_template: str, digest_path: str
) -> str:
    """Parse `body` as `json_type`, returning null unless the entire body is a single value of that type.

    `from_json` ignores anything after the first value. To detect trailing content, the body is parsed in a
    two-element array, followed by a sentinel containing the body's own digest, which the body cannot forge.
    `sentinel_template` is a value of the type with a `?` placeholder for the digest, located at `digest_path`.
    """
    prefix, suffix = sentinel_template.split("?")
    pair = f"from_json(concat('[', {body}, ',{prefix}', md5({body}), '{suffix}]'), 'array<{json_type}>', {_STRICT_JSON})"
    is_fully_parsed = f"size(pair) = 2 AND pair[1]{digest_path} = array(md5({body}))"
    return f"transform(array({pair}), pair -> if({is_fully_parsed}, pair[0], NULL))[0]"


def json_records(body: str, keys: Sequence[str]) -> str:
    """Parse a JSON array into structs with one string field per key, or null if the body is not a JSON array.

    Numbers that the parser would convert to doubles are quoted first to preserve their original text.
    Elements are parsed individually only as a fallback, when a non-object element fails the direct parse.
    """
    record_schema = f"struct<{', '.join(f'{key}: string' for key in keys)}>"
    direct_parse = _parse_strict_json(
        "spelled", f"array<{record_schema}>", f'[{{"{keys[0]}": "?"}}]', f".{keys[0]}"
    )
    items = _parse_strict_json("spelled", "array<string>", '["?"]', "")
    fallback_parse = f"transform({items}, item -> from_json(item, '{record_schema}'))"
    with_quoted_numbers = (
        f"""regexp_replace({body}, r'{_FRACTION_AFTER_KEY}', '$1"$2"')"""
    )
    return f"transform(array({with_quoted_numbers}), spelled -> coalesce({direct_parse}, {fallback_parse}))[0]"


def expand_scientific_notation(text: str) -> str:
    """Convert scientific notation, such as 1.2345678E7, to a plain decimal if it fits in 18 decimal places."""
    decimal_value = f"try_cast({text} AS DECIMAL(38, 18))"
    expanded = f"if(double({decimal_value}) = double({text}), format_number({decimal_value}, '0.{'#' * 18}'), {text})"
    return rf"if(contains(lower({text}), 'e') AND {text} RLIKE r'^-?\d+(\.\d+)?[eE][+-]?\d{{1,3}}\z', {expanded}, {text})"


def json_array_at_key(body: str, key: str) -> str:
    """Extract the array at `key` from a JSON object, or null if there is no such array."""
    parsed = _parse_strict_json(
        body, f"struct<{key}: array<string>>", f'{{"{key}": ["?"]}}', f".{key}"
    )
    return f"{parsed}.{key}"


def csv_records(body: str) -> str:
    """Split a CSV document into records, skipping blank lines. Quoted fields may span lines."""
    return (
        rf"regexp_extract_all(trim(LEADING '\uFEFF' FROM {body}), r'{_CSV_RECORD}', 0)"
    )


def csv_fields(record: str) -> str:
    """Split a CSV record into any number of fields and unquote them."""
    fields = f"regexp_extract_all(concat(',', {record}), r'{_CSV_FIELD}', 1)"
    unquoted = (
        f"""replace(regexp_replace(field, r'^"({_QUOTED_TEXT})"?', '$1'), '""', '"')"""
    )
    return f"""if(
        contains({record}, '"'),
        transform({fields}, field -> if(startswith(field, '"'), {unquoted}, field)),
        split({record}, ',')
    )"""


def once(expression: str) -> str:
    """Wrap an expensive expression in a generator so it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter it pushes below the projection, but it
    does not push a filter through the generator that produces the filtered column.
    """
    return f"explode(array({expression}))"
