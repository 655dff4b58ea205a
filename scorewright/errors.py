"""The exception raised for invalid job input."""


class InputError(ValueError):
    """A setting, table, file or bundle is invalid. The message explains what to fix."""
