"""Customer history: point-in-time snapshots per export, trends and SCD Type 2 account versions."""
