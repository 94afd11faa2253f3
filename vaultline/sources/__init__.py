"""Reading raw logs, the column mapping, landed files and storage locations."""
