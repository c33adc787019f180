"""One ``(spark, root) -> DataFrame`` entry point per published query."""
