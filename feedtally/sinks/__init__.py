"""Writers for text, Parquet layouts, archives and versioned count tables."""
