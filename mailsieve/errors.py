"""Exceptions raised for invalid inputs and stored models."""


class InputError(ValueError):
    """The input is invalid for the job, for example a training set that is missing a class."""


class ModelError(ValueError):
    """A model is missing, incomplete or inconsistent, or its fit did not converge."""
