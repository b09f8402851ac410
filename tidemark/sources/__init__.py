"""Reading and writing tables: raw scans, landed responses, sinks, merges."""
