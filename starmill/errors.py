"""Exceptions that callers and schedulers are expected to handle."""

from collections.abc import Mapping


class StarmillError(Exception):
    """Base class for the errors raised by this package."""


class SchemaMismatchError(StarmillError):
    """The schema of the incoming rows does not match the target table."""

    def __init__(self, differences: Mapping[str, str]):
        self.columns = list(differences)
        super().__init__(
            "; ".join(f"column {name}: {diff}" for name, diff in differences.items())
        )


class ConcurrentWriteError(StarmillError):
    """Another job modified the table while this job was preparing its write."""


class MissingInputError(StarmillError):
    """A required input folder or table does not exist."""


class UnexpectedHeaderError(StarmillError):
    """A delimited file's header does not match the declared column names."""


class RunFailedError(StarmillError):
    """A job processed everything it could, but some files, lines or data tests failed."""


class RunStoppedError(StarmillError):
    """A nightly run was stopped on request before its last task."""
