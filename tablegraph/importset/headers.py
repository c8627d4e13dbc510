"""CSV headers, which define the name, type and role of each field by position."""

from __future__ import annotations

import csv
import io
from dataclasses import dataclass

from pyspark.sql.types import DataType, StructType

from tablegraph.errors import LayoutError, PlanError
from tablegraph.importset.layout import NODE, folder_kind
from tablegraph.plans.specs import END, START

# Header tokens supported by bulk loaders, keyed by Spark type. Other types are declared as strings.
TYPE_TOKENS = {
    "string": "String",
    "int": "Int",
    "bigint": "Long",
    "float": "Float",
    "double": "Double",
}
FALLBACK_TOKEN = "string"

# Tokens that mark ID fields. Each is followed by an ID space in parentheses.
ID, START_ID, END_ID = "ID", "START_ID", "END_ID"

_SPARK_TYPES = {token: spark_type for spark_type, token in TYPE_TOKENS.items()}
_END_COLUMNS = {START_ID: START, END_ID: END}


@dataclass(frozen=True)
class HeaderField:
    """A header field: ``name``, ``name:Token`` or ``name:Token(Space)``. The name may be empty."""

    text: str

    @property
    def name(self) -> str:
        return self.text.partition(":")[0]

    @property
    def token(self) -> str | None:
        _, colon, type_spec = self.text.partition(":")
        return type_spec.partition("(")[0] if colon else None

    @property
    def id_space(self) -> str:
        """The namespace in which the ID is unique. IDs without one share the default, ``""``."""
        return self.text.partition(":")[2].partition("(")[2].removesuffix(")")

    @property
    def is_id(self) -> bool:
        return self.token in (ID, START_ID, END_ID)

    @property
    def column(self) -> str:
        """The DataFrame column name used when reading this field."""
        return (
            _END_COLUMNS.get(self.token) or self.name or (self.token or "field").lower()
        )

    @property
    def spark_type(self) -> str:
        return _SPARK_TYPES.get(self.token, "string")


@dataclass(frozen=True)
class Header:
    fields: tuple[HeaderField, ...]

    @classmethod
    def parse(cls, folder: str, text: str) -> Header:
        """Parse the contents of a header file and validate it for the folder's table kind."""
        try:
            lines = [
                line for line in csv.reader(io.StringIO(text), strict=True) if line
            ]
        except csv.Error as error:
            raise LayoutError(
                f"{folder}: the header is not valid CSV: {error}"
            ) from error
        if len(lines) != 1:
            raise LayoutError(f"{folder}: the header file must hold exactly one line")
        header = cls(tuple(map(HeaderField, lines[0])))
        required_tokens = [ID] if folder_kind(folder) == NODE else [END_ID, START_ID]
        if (
            sorted(field.token for field in header.fields if field.is_id)
            != required_tokens
        ):
            raise LayoutError(
                f"{folder}: the header's id fields must be {' and '.join(required_tokens)}"
            )
        if len({name.lower() for name in header.columns}) != len(header.fields):
            raise LayoutError(f"{folder}: two header fields have the same name")
        return header

    @classmethod
    def for_nodes(cls, schema: StructType, key: str, id_space: str) -> Header:
        """Build a node table header from ``schema``."""
        return cls._describe(
            schema, {key: _format_id_field(key, ID, id_space)}, typed=True
        )

    @classmethod
    def for_edges(
        cls, schema: StructType, start_space: str, end_space: str, typed: bool
    ) -> Header:
        """Build a relationship table header. Properties get a type token only if ``typed``."""
        id_fields = {
            START: _format_id_field("", START_ID, start_space),
            END: _format_id_field("", END_ID, end_space),
        }
        return cls._describe(schema, id_fields, typed)

    @classmethod
    def _describe(
        cls, schema: StructType, id_fields: dict[str, str], typed: bool
    ) -> Header:
        field_specs = []
        for field in schema:
            if not field.name or set(field.name) & set(":\r\n"):
                raise PlanError(
                    f"column name {field.name!r} cannot be written in a header"
                )
            property_spec = (
                f"{field.name}:{type_token(field.dataType)}" if typed else field.name
            )
            field_specs.append(id_fields.get(field.name, property_spec))
        return cls(tuple(map(HeaderField, field_specs)))

    @property
    def line(self) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            field.text for field in self.fields
        )
        return buffer.getvalue()

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def id_positions(self) -> list[int]:
        return [position for position, field in enumerate(self.fields) if field.is_id]

    def position(self, token: str) -> int:
        """Return the zero-based index of the ID field with ``token``."""
        return [field.token for field in self.fields].index(token)

    def field(self, token: str) -> HeaderField:
        return self.fields[self.position(token)]


def type_token(data_type: DataType) -> str:
    return TYPE_TOKENS.get(data_type.simpleString(), FALLBACK_TOKEN)


def _format_id_field(name: str, token: str, id_space: str) -> str:
    return f"{name}:{token}({id_space})" if id_space else f"{name}:{token}"
