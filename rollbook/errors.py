"""Exceptions that callers of the jobs are expected to handle."""


class RollbookError(Exception):
    """Base class for all rollbook exceptions."""


class InvalidRequest(RollbookError, ValueError):
    """An argument is missing or outside its allowed range."""


class IntegrityError(RollbookError):
    """Stored data does not match its recorded metadata."""


class PublishConflict(RollbookError):
    """Another job published to the catalog while this one was running."""


def require_range(name: str, value: int, min_value: int, max_value: int) -> None:
    """Raise ``InvalidRequest`` unless ``min_value <= value <= max_value``."""
    if not min_value <= value <= max_value:
        raise InvalidRequest(
            f"{name} must be between {min_value} and {max_value}, not {value}"
        )
