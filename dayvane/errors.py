"""Exceptions raised by a load before it modifies any data."""


class LoadError(Exception):
    """A load was rejected and its target is unchanged."""


class InvalidInputError(LoadError):
    """A strict load encountered a corrupt archive or an invalid line."""


class ConstraintViolation(LoadError):
    """New daily rows have a null key, a duplicate key or an id of the wrong length."""


class KeyConflict(LoadError):
    """An insert contains a station-day that already exists in the table."""
