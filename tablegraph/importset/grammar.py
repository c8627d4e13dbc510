"""Record grammar for CSV with multiline fields.

Files are parsed from the start, and only LF terminates a line. A valid record has as many fields as
the header, no quotes in unquoted fields, and a comma or line ending right after each quoted field.
If no valid record starts at a line, only that line is marked malformed and parsing resumes at the
next. A truncated record therefore loses one line, whereas a lenient parser would consume everything
up to the next quote.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from tablegraph.importset.dialect import Dialect

# Possible parse states of a record after a block of lines that starts inside one of its quoted fields.
CLOSED, OPEN, FAILED = "closed", "open", "failed"


class Continuation(NamedTuple):
    """A continued record's parse state, number of delimiters consumed, and end offset if closed."""

    fate: str
    n_commas: int = 0
    end: int = 0


class RecordGrammar:
    """Byte regexes over complete lines. All are possessive, so matching runs in linear time."""

    def __init__(self, dialect: Dialect, n_fields: int):
        self.n_commas = n_fields - 1
        quoted_text = dialect.quoted_text
        terminator = rf"(?:{dialect.line_end}|\Z)"
        field = rf'(?:"{quoted_text}"|[^",\n]*+)'
        record = rf"(?!\Z)(?:{field},){{{self.n_commas}}}+{field}{terminator}"

        def compile_pattern(pattern: str) -> re.Pattern[bytes]:
            return re.compile(pattern.encode(), re.DOTALL)

        self._unit = compile_pattern(rf"{record}|([^\n]++\n?|\n)")
        self._records = compile_pattern(f"(?:{record})*+")
        self._field = compile_pattern(f"{field},")
        self._last_field = compile_pattern(field + terminator)
        self._open_field = compile_pattern(rf'"{quoted_text}\Z')

    def units(self, data: bytes, start: int = 0) -> Iterator[tuple[int, bool]]:
        """Yield ``(end_offset, is_malformed)`` for each record or malformed line from ``start``."""
        return (
            (match.end(), match.lastindex == 1)
            for match in self._unit.finditer(data, start)
        )

    def unfinished(self, data: bytes, start: int = 0) -> list[int]:
        """Return the distinct delimiter counts of records still open at the end of ``data``.

        Parsing begins at ``start``. Whether an open record is valid depends on later lines, so
        parsing continues as if it were malformed.
        """
        comma_counts = set()
        while (start := self._records.match(data, start).end()) < len(data):
            state, n_commas, _ = self._follow(data, start)
            if state == OPEN:
                comma_counts.add(n_commas)
            start = data.find(b"\n", start) + 1 or len(data)
        return sorted(comma_counts)

    def continuation(self, data: bytes) -> Continuation:
        """Parse ``data`` as the continuation of a record, starting inside a quoted field."""
        state, n_commas, end = self._follow(b'"' + data, 0)
        return Continuation(state, n_commas, max(end - 1, 0))

    def _follow(self, data: bytes, offset: int) -> Continuation:
        for n_commas in range(self.n_commas + 1):
            if field_match := self._field.match(data, offset):
                offset = field_match.end()
            elif last_field_match := self._last_field.match(data, offset):
                return Continuation(CLOSED, n_commas, last_field_match.end())
            elif self._open_field.match(data, offset):
                return Continuation(OPEN, n_commas)
            else:
                break
        return Continuation(FAILED)
