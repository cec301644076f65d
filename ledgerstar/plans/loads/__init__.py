"""Jobs that write to the warehouse: full loads, file ingestion, merges and exports."""
