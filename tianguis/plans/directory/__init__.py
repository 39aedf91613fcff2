"""Directory maintenance: bulk editions, incremental updates and establishment history."""
