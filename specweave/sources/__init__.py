"""Readers: catalogue tables, landed raw files, the specifications API and JDBC tables."""
