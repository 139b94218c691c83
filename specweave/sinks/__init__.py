"""Writers: raw snapshots, staged JSON Lines, sorted layouts, Parquet and JDBC tables."""
