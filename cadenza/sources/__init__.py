"""Sources and sinks: export CSV, uploaded files, silver JSON, the catalog and its index."""
