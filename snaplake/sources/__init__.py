"""Sources and sinks: landed responses, lake tables, raw zone, catalog and JDBC copies."""
