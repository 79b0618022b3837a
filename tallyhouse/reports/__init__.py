"""Read-only warehouse reports. Each report takes ``(spark, location)`` and reads a single snapshot."""
