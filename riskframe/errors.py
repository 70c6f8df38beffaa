"""Exceptions raised when a job's input fails validation."""


class InputError(ValueError):
    """An input table is missing or violates a constraint that the job relies on."""


class ModelError(ValueError):
    """A stored model is incomplete or inconsistent."""
