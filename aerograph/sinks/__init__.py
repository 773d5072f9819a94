"""Writers: versioned tables, CSV and JSON files, topics, console."""
