"""Sources and sinks: Parquet source tables, the order topic, CSV, JDBC, and
the append/overwrite sinks of the layered tables."""
