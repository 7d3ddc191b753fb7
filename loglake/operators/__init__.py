"""DataFrame operators: offsets, decoding, filtering, routing, audit, compaction and retention."""
