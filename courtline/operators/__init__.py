"""DataFrame -> DataFrame operators: conforming, merging, metrics, reports, checks."""
