"""Writers for published reports and for tables persisted between job runs."""
