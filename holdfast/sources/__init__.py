"""Customer data sources: landed tables, CSV files, file deliveries and a CDC feed."""
