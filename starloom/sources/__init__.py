"""Extract schemas and readers, raw and gold zones, delimited text, landed lines."""
