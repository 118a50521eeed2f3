"""Table-to-table transforms over listings, change feeds and partner files."""
