"""Writers: partitioned lake tables, catalog tables and views, JDBC and Kafka."""
