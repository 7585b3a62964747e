"""Data I/O: schemas, API page and CSV formats, scratch space and table storage."""
