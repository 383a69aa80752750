"""Intermediate results of operators that take several steps."""

from cartwright.session import written

__all__ = ["written"]
