"""Reading landed tables and footers, lake layout, batch-replacing writes, warehouse export."""
