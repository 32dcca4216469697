"""Column expressions: cleaning, dialect-aware parsing and sample statistics."""
