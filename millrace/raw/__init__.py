"""The raw zone: landing topics as files, listing those files, and log retention and compaction."""
