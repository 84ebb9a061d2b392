"""Mixed-format date cells as Spark SQL expressions.

A cell is either a spreadsheet serial day number or text. Serials count days from
1899-12-30, so 45292 is 2024-01-01 and 60 is 1900-02-28 (no leap-day quirk). Text is read
day first (d.m.yyyy, d/m/yyyy, d-m-yyyy, optionally with a time), then as ISO
yyyy-mm-dd, and last as month first m/d/yyyy. The time of day is dropped. Anything
else, including impossible calendar dates, becomes NULL.
"""

from __future__ import annotations

# Serial day numbers outside this range fall outside the dates a spreadsheet tool can hold.
SERIAL_MIN = -81182
SERIAL_MAX = 132320

NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
_TIME = r"(?: (?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)?"
_DAY_FIRST = r"^([0-9]{1,2})([./-])([0-9]{1,2})\2([0-9]{4})" + _TIME + r"\z"
_ISO = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})" + _TIME + r"\z"


def serial_to_date(cell: str) -> str:
    """Spreadsheet serial (text holding a plain number) to a date, NULL outside the usable range."""
    number = f"try_cast({cell} AS double)"
    day = f"date_add(DATE'1899-12-30', int(floor({number})))"
    return f"CASE WHEN {number} BETWEEN {SERIAL_MIN} AND {SERIAL_MAX} THEN {day} END"


def _rearranged(cell: str, pattern: str, parts: str) -> str:
    return f"try_cast(regexp_replace({cell}, r'{pattern}', '{parts}') AS date)"


def parse_mixed_date(cell: str) -> str:
    """SQL that parses one raw date cell of any supported form into a date, or NULL."""
    day_first = _rearranged(cell, _DAY_FIRST, "$4-$3-$1")
    month_first = f"CASE WHEN contains({cell}, '/') THEN {_rearranged(cell, _DAY_FIRST, '$4-$1-$3')} END"
    return f"""CASE
        WHEN {cell} RLIKE r'{NUMBER}' THEN {serial_to_date(cell)}
        WHEN {cell} RLIKE r'{_DAY_FIRST}' THEN coalesce({day_first}, {month_first})
        WHEN {cell} RLIKE r'{_ISO}' THEN {_rearranged(cell, _ISO, '$1')} END"""
