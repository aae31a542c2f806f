"""Output sinks: partitioned tables and named files for users and brokers."""
