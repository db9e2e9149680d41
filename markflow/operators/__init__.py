"""Table-in, table-out building blocks: joins, lookups, routing, grain control."""
