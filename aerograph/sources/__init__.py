"""Readers: landed tables, topics (Kafka or a folder stand-in) and files."""
