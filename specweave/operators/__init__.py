"""DataFrame -> DataFrame operators over catalogue records, responses and loaded tables."""
