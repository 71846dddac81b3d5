"""Table scans with declared schemas, and the CSV and ledger sinks."""
