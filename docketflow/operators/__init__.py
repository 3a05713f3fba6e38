"""Operators: DataFrame transformations that neither write tables nor send requests."""
