"""Text corpus preparation for language-model training: filtering, deduplication, scanning and packing."""
