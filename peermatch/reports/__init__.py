"""Reports on data quality and on planned or completed runs."""
