"""Models that are fitted with Spark or applied to Spark columns."""
