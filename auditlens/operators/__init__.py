"""DataFrame-in, DataFrame-out operators over audit events."""
