"""Sources and sinks: input tables, raw text files, stored tables, CSV and JDBC."""
