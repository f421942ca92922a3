"""Reading the star schema: declared schemas and the :class:`Star` bundle."""

from orderlens.sources.star import DIMENSIONS, Star, load_star, read_table

__all__ = ["DIMENSIONS", "Star", "load_star", "read_table"]
