"""DataFrame -> DataFrame transformations; no I/O besides what callers pass in."""
