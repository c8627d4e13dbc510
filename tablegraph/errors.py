"""Exceptions raised for invalid plans, files or data."""


class TableGraphError(Exception):
    """Base class for all tablegraph exceptions."""


class PlanError(TableGraphError, ValueError):
    """A label, column, path or setting is missing or unsafe. Nothing has been written."""


class LayoutError(TableGraphError):
    """An import set cannot be loaded because its folder layout or header files are invalid."""


class DataError(TableGraphError):
    """Rows violate a constraint that the caller chose to enforce."""


class StoreError(TableGraphError):
    """A stored graph lacks what was asked for, or another writer changed it first."""
