"""Cell rules for raw shipment text: NULL tokens, typing and the checks that reject a file.

All rules are SQL expressions over a column's name, so they run inside whole-stage codegen
and cost little to build for forty columns.
A cell is *bad* when it holds a value that cannot be stored in its column: an integer
with a non-zero fraction or out of range, a class outside a short, a volume that is
not a '.' number or does not fit NUMERIC(10,2), or text over its length limit.
Unreadable dates are never bad: they become NULL.
"""

from __future__ import annotations

from railyard import model
from railyard.functions.dates import NUMBER, parse_mixed_date

_INTEGER = r"^[+-]?[0-9]+([.]0+)?\z"
SHORT_MIN, SHORT_MAX = -32768, 32767


def _list(values: list[str]) -> str:
    return "(" + ", ".join(f"'{value}'" for value in values) + ")"


IS_WORKBOOK = f"lower(suffix) IN {_list(model.WORKBOOK_SUFFIXES)}"


def clean_cell(cell: str, is_workbook: str = IS_WORKBOOK) -> str:
    """Raw cell with NULL tokens turned into NULL; nothing is trimmed and case is kept."""
    return f"CASE WHEN {cell} IN {_list(model.NULL_TOKENS)} OR ({cell} = ' ' AND {is_workbook}) THEN NULL ELSE {cell} END"


def _whole(cell: str) -> str:
    """The long in text that is a whole number, NULL where it does not fit."""
    return f"try_cast(substring_index({cell}, '.', 1) AS long)"


def to_long(cell: str) -> str:
    return f"CASE WHEN {cell} RLIKE r'{_INTEGER}' THEN {_whole(cell)} END"


def to_short(cell: str) -> str:
    return f"CASE WHEN {cell} RLIKE r'{_INTEGER}' AND {_whole(cell)} BETWEEN {SHORT_MIN} AND {SHORT_MAX} THEN CAST({_whole(cell)} AS short) END"


def to_volume(cell: str) -> str:
    """'.'-decimal text rounded half up to two places; NULL unless it fits NUMERIC(10,2)."""
    return f"CASE WHEN {cell} RLIKE r'{NUMBER}' THEN try_cast({cell} AS {model.VOLUME_TYPE.simpleString()}) END"


def violation_rule(name: str, cell: str) -> str:
    """Rule a cleaned cell breaks ('integer', 'short', 'decimal', 'length'), or NULL if it is fine."""
    if name in model.SHORT_COLUMNS:
        fits = f"coalesce({_whole(cell)} BETWEEN {SHORT_MIN} AND {SHORT_MAX}, false)"
        return f"CASE WHEN {cell} NOT RLIKE r'{_INTEGER}' THEN 'integer' WHEN {cell} IS NOT NULL AND NOT {fits} THEN 'short' END"
    if name in model.LONG_COLUMNS:
        return f"CASE WHEN {cell} IS NOT NULL AND {to_long(cell)} IS NULL THEN 'integer' END"
    if name in model.DECIMAL_COLUMNS:
        return f"CASE WHEN {cell} IS NOT NULL AND {to_volume(cell)} IS NULL THEN 'decimal' END"
    if name in model.LENGTH_LIMITS:
        return f"CASE WHEN length({cell}) > {model.LENGTH_LIMITS[name]} THEN 'length' END"
    return "string(NULL)"


def typed_cell(name: str, cell: str) -> str:
    """Cleaned text cell converted to its landing type."""
    if name in model.DATE_COLUMNS:
        return parse_mixed_date(cell)
    if name in model.LONG_COLUMNS:
        return to_long(cell)
    if name in model.SHORT_COLUMNS:
        return to_short(cell)
    if name in model.DECIMAL_COLUMNS:
        return to_volume(cell)
    return cell


CHECKED_COLUMNS = [
    c
    for c in model.CELL_COLUMNS
    if c in model.INTEGER_COLUMNS or c in model.DECIMAL_COLUMNS or c in model.LENGTH_LIMITS
]
