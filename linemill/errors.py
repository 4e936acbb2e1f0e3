"""Exceptions shared across the library."""


class ConvergenceError(RuntimeError):
    """Raised when an algorithm does not converge within the iteration limit."""
