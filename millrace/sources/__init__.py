"""I/O for files, catalog tables, versioned state, databases and Kafka."""
