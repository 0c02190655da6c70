"""Custom exceptions raised by the jobs."""


class InputError(ValueError):
    """A raw input is invalid."""


class SchemaError(ValueError):
    """A table's column names, order or types do not match its declared schema."""


class MissingOutputError(RuntimeError):
    """A required output is missing or was only partially written."""
