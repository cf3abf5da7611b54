"""Reading sources, staging catalog tables and exporting files."""

from loomgraph.sources.tables import (
    describe_schema, drop_table, layer_options, save_table, scan_catalog_table, scan_csv,
    scan_external_table, sql_select_all, table_exists, write_batched,
)

__all__ = [
    "describe_schema", "drop_table", "layer_options", "save_table", "scan_catalog_table",
    "scan_csv", "scan_external_table", "sql_select_all", "table_exists", "write_batched",
]
