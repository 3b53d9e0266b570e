"""Exceptions raised by the library."""

from collections.abc import Mapping, Sequence


class TillworkError(Exception):
    """Base class for library errors. The failed operation has not committed anything when one is raised."""


class MissingTablesError(TillworkError):
    """A dataset is missing required tables."""

    def __init__(self, folder: str, tables: Sequence[str]):
        super().__init__(
            f"data set {folder} lacks required tables: {', '.join(tables)}"
        )
        self.tables = list(tables)


class ConstraintViolationError(TillworkError):
    """Rows violate data model constraints. `counts` maps each constraint to its number of violations."""

    def __init__(self, counts: Mapping[str, int]):
        details = "; ".join(
            f"{constraint} ({count})" for constraint, count in sorted(counts.items())
        )
        super().__init__(f"broken rules: {details}")
        self.counts = dict(counts)


class KeyConflictError(TillworkError):
    """Database files contain conflicting rows for the same key.

    Each conflict is a tuple of (table, number of conflicting keys, first such key, two files containing it).
    """

    def __init__(self, conflicts: Sequence[tuple[str, int, str, Sequence[str]]]):
        details = (
            f"{table} ({count}), first {key} in {' and '.join(files)}"
            for table, count, key, files in conflicts
        )
        super().__init__(f"clashing keys: {'; '.join(details)}")


class OutOfOrderRequestError(TillworkError):
    """A stream received a new request after later requests had already been applied."""


class ConcurrentWriteError(TillworkError):
    """Another job committed to the dataset after this job opened it."""


class UnreadableDatabaseError(TillworkError):
    """A database file is missing, is not a valid database, or does not contain the requested table."""


class StatementNotAllowedError(TillworkError):
    """An SQL statement is not a read-only query."""
