"""Reading and publishing: Parquet tables, CSV landing files and lines, the
versioned ORC history store and catalog tables."""
