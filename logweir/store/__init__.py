"""The log store: managed tables in the Spark catalog and their maintenance jobs."""
