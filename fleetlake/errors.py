"""Exceptions that abort a job before it overwrites any data."""


class JobError(RuntimeError):
    """Base class for errors raised explicitly by jobs."""


class SourceError(JobError):
    """The source reported an error or returned unreadable data."""


class RejectedRowsError(JobError):
    """Raised in strict mode for rows that would otherwise be quarantined."""
