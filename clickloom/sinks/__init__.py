"""Output sinks: saved tables, JSON documents, and scratch tables that truncate lineage."""
