"""Errors raised by the library. Messages include column names, paths and counts, but never cell values."""

from collections.abc import Iterable, Mapping


class ReleaseError(Exception):
    """Base class for all library-specific errors."""


class MissingColumnsError(ReleaseError):
    """An input is missing required columns. Extra columns are also listed to help spot misspellings."""

    def __init__(self, missing_columns: Iterable[str], extra_columns: Iterable[str]):
        self.missing_columns = set(missing_columns)
        self.extra_columns = set(extra_columns)
        super().__init__(
            f"the input lacks {sorted(self.missing_columns)}; its other columns are {sorted(self.extra_columns)}"
        )


class InvalidCellError(ReleaseError):
    """A cell failed validation during a strict read. ``place`` is its location in the input."""

    def __init__(self, column: str, reason: str, place: str = ""):
        self.column = column
        self.reason = reason
        self.place = place
        super().__init__(
            f"column {column} holds an invalid cell ({reason}){place and f' in {place}'}"
        )


class MalformedFileError(ReleaseError):
    """A strict read could not parse a file into records that match its header."""


class DamagedRegistryError(ReleaseError):
    """A saved registry is unreadable or incomplete. Continuing would resample people from earlier waves."""


class ArgumentsChangedError(ReleaseError):
    """A run was resumed in the same folder with different arguments or input."""


class AuditError(ReleaseError):
    """Pre-release audit checks failed. ``findings`` maps each check to its number of failing rows."""

    def __init__(self, findings: Mapping[str, int]):
        self.findings = dict(findings)
        super().__init__(
            "; ".join(
                f"{check}: {count}" for check, count in sorted(self.findings.items())
            )
        )


class NotConvergedWarning(RuntimeWarning):
    """A fit reached the maximum number of iterations without converging."""
