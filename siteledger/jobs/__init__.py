"""Jobs that take DataFrames and maintain tables in an output directory. Each is idempotent and resumable."""
