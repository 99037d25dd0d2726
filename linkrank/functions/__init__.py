"""Column expressions shared across the library."""

from linkrank.functions.columns import (
    clean_line,
    decimal_long,
    decimal_double,
    walk_draws,
)

__all__ = ["clean_line", "decimal_long", "decimal_double", "walk_draws"]
