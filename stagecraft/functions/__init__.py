"""Scalar column functions: text cleaning and typed conversion."""

from stagecraft.functions import text, values

__all__ = ["text", "values"]
