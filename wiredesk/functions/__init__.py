"""Column expressions for UTC timestamp arithmetic, keyword extraction and breaking-news detection."""
