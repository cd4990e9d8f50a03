"""User-facing exceptions."""


class TillcastError(Exception):
    """Base class for all tillcast exceptions."""


class SettingsError(TillcastError, ValueError):
    """A setting is unknown, has the wrong type or is out of range."""


class MissingInputError(TillcastError):
    """A required file, table, column or saved model is missing or only partially written."""


class MalformedModelError(TillcastError, ValueError):
    """A saved model cannot be evaluated."""
