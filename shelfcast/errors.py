"""Exceptions raised by jobs for invalid input."""

from collections.abc import Iterable


class ShelfcastError(Exception):
    """Base class for errors caused by the caller's input or configuration."""


class MissingColumnsError(ShelfcastError, ValueError):
    """A table or file is missing required columns."""

    def __init__(self, source_name: str, columns: Iterable[str]):
        self.columns = list(columns)
        super().__init__(
            f"{source_name} lacks required columns: {', '.join(self.columns)}"
        )


class MixedLayoutsError(ShelfcastError, ValueError):
    """CSV files read as one table have different headers, or only some use CR line endings."""


class UnclosedQuoteError(ShelfcastError, ValueError):
    """A quoted CSV field spans far more lines than a valid record would."""


class UnknownStoreError(ShelfcastError, ValueError):
    """A forecast was requested for a store that is not in the stores table."""


class LocationError(ShelfcastError, ValueError):
    """A storage path is not configured, or writing to it would overwrite other files."""


class MissingOutputError(ShelfcastError, FileNotFoundError):
    """A saved forecast, model or history is absent or was only partly written."""


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], source_name: str
) -> None:
    """Raise ``MissingColumnsError`` if a required column is missing. Names must match exactly."""
    actual_columns = set(actual_columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(source_name, missing_columns)
