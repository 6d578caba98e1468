"""Data sources: Parquet tables, directory-backed topics and time-ordered replays."""
