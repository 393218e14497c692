"""Custom exceptions raised by the jobs."""


class DataQualityError(ValueError):
    """Raised in strict mode for invalid data that would otherwise be quarantined or skipped."""


class CommitConflict(RuntimeError):
    """Raised when a concurrent writer commits first. Nothing was published, so the job is safe to retry."""
