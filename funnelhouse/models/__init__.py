"""Staging models: business rules implemented as DataFrame transformations.

`staging.Staging` composes them, and `queries` exposes each one over a source directory.
"""
