"""Column-level helpers shared by the operators and jobs."""

from loomgraph.functions.casts import (
    add_uuid, cast_double, cast_long, content_key, date_literal, require_not_null,
)
from loomgraph.functions.ordering import row_order

__all__ = [
    "add_uuid", "cast_double", "cast_long", "content_key", "date_literal",
    "require_not_null", "row_order",
]
