"""Custom exceptions raised by the jobs."""


class ValidationError(ValueError):
    """Raised when data fails a required pre-write validation check."""


class MissingTableError(LookupError):
    """Raised when a source listing or stored table does not exist at the given location."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits to the table first. The conflicting write is not applied."""
