"""Log collection pipeline: routing, publishing, archiving, parsing and ingestion."""
