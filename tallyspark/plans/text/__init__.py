"""Text search jobs: index builds, lookups, ranked search, statistics and log answering."""
