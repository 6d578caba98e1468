"""Preconfigured entry points that run each job on a folder of tables.

Each plan is a function of ``(spark, folder)`` that reads its input tables, runs a job with the
platform's default parameters and returns the result. Plans that write output use a scratch dataset,
so they are safe to run on any data. Override parameters with keyword arguments. For plans that also
produce a model or table, ``output`` specifies a new folder in which to persist it.

``sql/`` contains an independent DuckDB SQL reference implementation of each exact plan.
"""
