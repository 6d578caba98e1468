"""Severity levels. Lexicographic order differs from rank: 'ERROR' sorts before 'WARNING'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, isnotnull, lit, upper, when

# The syslog levels of RFC 5424, lowest first.
LEVELS = (
    "DEBUG",
    "INFO",
    "NOTICE",
    "WARNING",
    "ERROR",
    "CRITICAL",
    "ALERT",
    "EMERGENCY",
)

# Coarser severity classes used by reports and models, mapped to their levels.
CLASSES = {
    "debug": ("DEBUG",),
    "info": ("INFO", "NOTICE"),
    "warning": ("WARNING",),
    "error": ("ERROR", "CRITICAL", "ALERT", "EMERGENCY"),
}


def severity_level(severity: Column | str = "severity") -> Column:
    """Normalize a severity to its uppercase level, without trimming; null if unrecognized."""
    level = upper(severity)
    return when(level.isin(*LEVELS), level)


def severity_rank(severity: Column | str = "severity") -> Column:
    """Return the rank from 1 (DEBUG) to 8 (EMERGENCY), or 0 for a null or unknown severity."""
    return coalesce(array_position(lit(list(LEVELS)), upper(severity)), lit(0))


def severity_at_least(min_level: str, severity: Column | str = "severity") -> Column:
    """Check whether a severity is ``min_level`` or above; never null."""
    if min_level.upper() not in LEVELS:
        raise ValueError(
            f"Unknown level {min_level!r}; choose from {', '.join(LEVELS)}"
        )
    matching_levels = LEVELS[LEVELS.index(min_level.upper()) :]
    return isnotnull(severity) & upper(severity).isin(*matching_levels)


def is_error(severity: Column | str = "severity") -> Column:
    """Check whether a severity is ERROR or above; never null."""
    return severity_at_least("ERROR", severity)


def severity_class(severity: Column | str = "severity") -> Column:
    """Map a severity to its class; null if the level is unrecognized."""
    level = upper(severity)
    return coalesce(
        *(when(level.isin(*levels), label) for label, levels in CLASSES.items())
    )
