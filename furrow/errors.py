"""Custom exceptions raised by the jobs."""


class BadDataError(ValueError):
    """Raised when the input violates an enforced validation rule; nothing was written."""
