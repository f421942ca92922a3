"""The ready-made analyses, one module per family.

Each module holds functions ``(star, **parameters) -> DataFrame`` and, beside them, DuckDB SQL
constants that state the same results independently; the tests compare the two.
"""
