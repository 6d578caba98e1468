"""Time series aggregation for dashboards and alert policy evaluation."""
