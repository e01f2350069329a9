"""Table maintenance: merges, incremental loads and backfills. All are idempotent."""
