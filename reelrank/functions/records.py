r"""Record lists: text such as ``[{'id': 1, 'name': "Kid's"}, {'id': None, 'name': 'A\xa0B'},]``.

These are Python literals. ``from_json`` rejects ``None``, ``\x`` escapes and trailing commas and
cannot tell ``5`` from ``'5'``, so fields are picked out with regular expressions instead. Every
repetition is possessive, which keeps matching linear and off the stack however long a list is.
The rare list with brackets inside its records is first reduced to a flat one, at any depth.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.functions.binding import evaluate_once

_CODE_ESCAPE = r"\\(?:x\p{XDigit}{2}|u\p{XDigit}{4}|U00(?:0\p{XDigit}|10)\p{XDigit}{4})"
_ESCAPE = rf"{_CODE_ESCAPE}|\\N\{{[-0-9A-Za-z ]++\}}|\\[0-7]{{1,3}}+|\\[^xuUN]"
_STRING_LITERAL = (
    rf"""(?:'(?:[^'\\\r\n]++|{_ESCAPE})*+'|"(?:[^"\\\r\n]++|{_ESCAPE})*+")"""
)
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_SCALAR = rf"{_STRING_LITERAL}|{_NUMBER}|None|True|False"

# The single-character escapes in a Python string literal, and their decoded values.
_ESCAPE_CHARS = "\\'\"abfnrtv\n"
_UNESCAPED_CHARS = "\\'\"\a\b\f\n\r\t\v"

_FIELD = rf"{_STRING_LITERAL}\s*+:\s*+(?:{_SCALAR})"


def _build_container_pattern(item: str, brackets: str = "{}") -> str:
    """Build a regex for zero or more comma-separated items in ``brackets``.

    A trailing comma is allowed.
    """
    opening, closing = (f"\\{bracket}" for bracket in brackets)
    return rf"{opening}\s*+(?:(?:{item})\s*+(?:,\s*+|(?={closing})))*+{closing}"


_RECORD = _build_container_pattern(_FIELD)
_FLAT_LIST = rf"\A\s*+{_build_container_pattern(_RECORD, '[]')}\s*+\z"
# A list, tuple, set or dictionary of scalars.
_CONTAINERS = (
    *(_build_container_pattern(_SCALAR, brackets) for brackets in ("[]", "()", "{}")),
    _build_container_pattern(rf"(?:{_SCALAR})\s*+:\s*+(?:{_SCALAR})"),
)
_FLAT_CONTAINERS = rf"\A(?:{'|'.join(_CONTAINERS)})*+\z"
# A bracket and the text that follows it, up to the next unquoted bracket.
_BRACKET_SEGMENT = rf"""[()\[\]{{}}](?:{_STRING_LITERAL}|[^'"()\[\]{{}}]++)*+"""
_BRACKET_SEGMENTS_ONLY = rf"\A\s*+(?:{_BRACKET_SEGMENT})++\z"
# The outer list is at nesting depth 1 and its records are at depth 2.
_RECORD_DEPTH = 2


def is_record_list(text: Column) -> Column:
    """Check whether ``text`` is a well-formed list containing only records."""
    return _to_flat_list(text).isNotNull()


def record_list_status(text: Column) -> Column:
    """Return the parse status of ``text``: ``missing``, ``ok`` or ``unreadable``."""
    return (
        F.when(text.isNull(), "missing")
        .when(is_record_list(text), "ok")
        .otherwise("unreadable")
    )


def parse_record_list(text: Column, fields: dict[str, type]) -> Column:
    """Parse a record list into an array of structs, or null if ``text`` is not a record list.

    ``fields`` maps each key to extract to ``str`` or ``int``. Missing values and type mismatches
    become null.
    """

    def extract_records(flat_list: Column) -> Column:
        values = (
            _extract_field_values(flat_list, key, dtype).alias(key)
            for key, dtype in fields.items()
        )
        return F.arrays_zip(*values)

    fields_ddl = ", ".join(
        f"`{key}`: {'string' if dtype is str else 'long'}"
        for key, dtype in fields.items()
    )
    return evaluate_once(_to_flat_list(text), extract_records).cast(
        f"array<struct<{fields_ddl}>>"
    )


def parse_record(text: Column, fields: dict[str, type]) -> Column:
    """Parse a single record with no enclosing list. See :func:`parse_record_list`."""
    return F.get(parse_record_list(F.concat(F.lit("["), text, F.lit("]")), fields), 0)


def record_names(text: Column) -> Column:
    """Return each record's string ``name``, in order; empty if ``text`` is not a record list."""
    names = F.array_compact(_extract_field_values(_to_flat_list(text), "name", str))
    return F.coalesce(names, F.array().cast("array<string>"))


def _to_flat_list(text: Column) -> Column:
    """Replace nested record values with ``None``; return null if ``text`` is not a record list."""
    flattened = evaluate_once(
        _replace_nested_values(text), lambda flat: F.when(flat.rlike(_FLAT_LIST), flat)
    )
    return F.when(text.rlike(_FLAT_LIST), text).when(
        text.rlike(_BRACKET_SEGMENTS_ONLY), flattened
    )


def _replace_nested_values(text: Column) -> Column:
    """Keep only the outer list and its records; return null if any nested value is malformed.

    Sorting by depth makes each container's segments contiguous, with ``None`` in place of its child
    containers. A single pass can then validate them all as flat containers.
    """

    def join_outer_if_valid(segments: Column) -> Column:
        outer = F.filter(segments, lambda segment: segment.depth == _RECORD_DEPTH).text
        inner = F.filter(segments, lambda segment: segment.depth > _RECORD_DEPTH).text
        return F.when(
            F.array_join(inner, "").rlike(_FLAT_CONTAINERS), F.array_join(outer, "")
        )

    pieces = F.transform(
        F.regexp_extract_all(text, F.lit(_BRACKET_SEGMENT), 0),
        lambda piece, index: F.struct(index.alias("place"), piece.alias("text")),
    )
    return evaluate_once(
        F.sort_array(evaluate_once(pieces, _split_by_depth)), join_outer_if_valid
    )


def _split_by_depth(pieces: Column) -> Column:
    """Return ``(depth, place, text)`` for each opening segment and both sides of each closing one.

    Depth is computed without a stack: the opening or closing bracket at index n among its own type
    is preceded by n brackets of that type, so all other preceding brackets are the opposite type.
    """

    def build_segment(depth: Column, piece: Column, text: Column) -> Column:
        depth = F.greatest(depth, F.lit(_RECORD_DEPTH)).alias("depth")
        return F.struct(depth, piece.place.alias("place"), text.alias("text"))

    def tag_opening(piece: Column, n: Column) -> Column:
        return build_segment(2 * n + 1 - piece.place, piece, piece.text)

    def split_closing(piece: Column, n: Column) -> Column:
        depth = piece.place - 2 * n
        bracket = build_segment(depth, piece, F.substring(piece.text, 1, 1))
        remainder = build_segment(
            depth - 1, piece, F.overlay(piece.text, F.lit("None"), 1, 1)
        )
        unchanged = F.array(build_segment(depth, piece, piece.text))
        return F.when(depth > _RECORD_DEPTH, F.array(bracket, remainder)).otherwise(
            unchanged
        )

    def filter_pieces(brackets: str) -> Column:
        return F.filter(
            pieces, lambda piece: F.substring(piece.text, 1, 1).isin(*brackets)
        )

    openings = F.transform(filter_pieces("[({"), tag_opening)
    closings = F.transform(filter_pieces("])}"), split_closing)
    return F.concat(openings, F.flatten(closings))


def _extract_field_values(flat_list: Column, key: str, dtype: type) -> Column:
    field_pattern = rf"""(?:'{key}'|"{key}")\s*+:\s*+({_SCALAR})"""
    literals = F.regexp_extract_all(
        flat_list, F.lit(_build_container_pattern(f"{field_pattern}|{_FIELD}")), 1
    )
    return F.transform(
        literals, {str: _parse_string_literal, int: _parse_integer_literal}[dtype]
    )


def _parse_integer_literal(literal: Column) -> Column:
    return literal.try_cast("long")


def _parse_string_literal(literal: Column) -> Column:
    body = literal.substr(F.lit(2), F.length(literal) - 2)
    pieces = F.regexp_extract_all(body, F.lit(rf"{_ESCAPE}|[^\\]++"), 0)
    return (
        F.when(~(literal.startswith("'") | literal.startswith('"')), None)
        .when(literal.contains("\\"), F.array_join(F.transform(pieces, _unescape), ""))
        .otherwise(body)
    )


def _unescape(piece: Column) -> Column:
    """Decode one escape sequence, leaving unknown escapes and plain text unchanged."""
    letter = F.substring(piece, 2, 1)
    return (
        F.when(~piece.startswith("\\"), piece)
        .when(piece.rlike(r"(?i)\A\\u(0000)?d[89a-f]"), "\ufffd")
        .when(letter.isin("x", "u", "U"), _decode_code_point(F.substring(piece, 3, 8)))
        .when(
            letter == "N",
            F.coalesce(
                _decode_code_point(F.conv(_resolve_named_escape(piece), 10, 16)), piece
            ),
        )
        .when(
            letter.between("0", "7"),
            _decode_code_point(F.conv(F.substring(piece, 2, 3), 8, 16)),
        )
        .when(
            F.lit(_ESCAPE_CHARS).contains(letter),
            F.translate(letter, _ESCAPE_CHARS, _UNESCAPED_CHARS),
        )
        .otherwise(piece)
    )


def _resolve_named_escape(escape: Column) -> Column:
    name = escape.substr(F.lit(4), F.length(escape) - 4)
    return F.try_reflect(F.lit("java.lang.Character"), F.lit("codePointOf"), name)


def _decode_code_point(hex_digits: Column) -> Column:
    byte_order_mark = F.lit("0000FEFF")
    return F.decode(
        F.unhex(F.concat(byte_order_mark, F.lpad(hex_digits, 8, "0"))), "UTF-32"
    )
