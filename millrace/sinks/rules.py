"""Save modes that control how a write handles an existing destination."""

# Maps each ``if_exists`` option to its Spark save mode.
SAVE_MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}


class TableExistsError(Exception):
    """Raised when the destination exists and must not be modified. It is left unchanged."""


def validate_if_exists(if_exists: str) -> None:
    """Reject an unknown ``if_exists`` option before anything is written."""
    if if_exists not in SAVE_MODES:
        raise ValueError(
            f"Unknown rule {if_exists!r}; choose from {', '.join(SAVE_MODES)}"
        )
