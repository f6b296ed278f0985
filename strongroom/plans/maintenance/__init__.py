"""Table maintenance: compaction, late-arriving extracts and satellite splits."""
