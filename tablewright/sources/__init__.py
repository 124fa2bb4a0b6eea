"""Table schemas, file system utilities and two Parquet-backed stores."""
