"""File-based batch jobs: format conversions and incrementally maintained tables."""
