"""Collect, store, monitor and analyse the logs of many projects with Apache Spark."""

from logweir.session import configure, get_session

__all__ = ["configure", "get_session"]
