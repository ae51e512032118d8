"""Sources: landed tables, landed result pages and stored report results."""

from pestwatch.sources.tables import read_table

__all__ = ["read_table"]
