"""Reports for dashboards, analysts and retention staff, built from scored customers."""
