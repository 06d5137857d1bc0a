"""I/O layer: declared schemas, input folders, raw CSV deliveries, stored tables and staging storage."""
