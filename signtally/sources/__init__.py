"""Data sources and sinks: input tables, brokers, offset ledgers and result tables."""
