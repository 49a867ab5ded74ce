"""Column expressions: calendar arithmetic, measures, JSON documents and text."""
