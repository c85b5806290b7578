"""Table operations of the shop: cleaning, keys, orders, reports, catalog, warehouse."""
