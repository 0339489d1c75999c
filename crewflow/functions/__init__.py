"""Column expressions: status tests, skill tokens, display casing, time maths."""

from crewflow.functions import columns

__all__ = ["columns"]
