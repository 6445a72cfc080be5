"""Jobs that write tables: layer refresh, file loads and incremental merges."""
