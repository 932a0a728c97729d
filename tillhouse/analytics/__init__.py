"""Reports on revenue, products, customers and fulfilment, computed from the star schema."""
