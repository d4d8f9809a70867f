"""Column expressions that clean scraped text into typed values."""
