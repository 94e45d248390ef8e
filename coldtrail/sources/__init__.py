"""Data sources and sinks: tables, folders, manifests, archive objects and Kafka."""
