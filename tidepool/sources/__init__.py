"""Readers: landed message topics, Kafka topics, text lines and JDBC tables."""
