"""Data sources: landing tables, raw workbooks and archives, request payloads and the hardware database."""
