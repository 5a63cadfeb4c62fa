"""Statistics jobs: mergeable moments and population variance per batch."""
