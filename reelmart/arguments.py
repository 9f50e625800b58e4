"""Job argument validation, run before any processing starts."""


def require_at_least(least: int, /, **arguments: int) -> None:
    """Raise ``ValueError`` if any keyword argument is less than ``least``."""
    for name, value in arguments.items():
        if value < least:
            raise ValueError(f"{name} must be at least {least}, not {value}")
