"""Where documents go: a date-partitioned document table and bulk request bodies."""
