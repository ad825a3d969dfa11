"""Column-level building blocks: conversions, rounding and quantiles."""
