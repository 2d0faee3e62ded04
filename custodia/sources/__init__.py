"""Sources and sinks: table sets, CSV, JDBC and the load modes of the warehouse."""
