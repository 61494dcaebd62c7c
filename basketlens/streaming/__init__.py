"""Incremental processing of landing invoice lines: a cleaning stream, a
streaming RFM state, and monthly merges into a stored RFM table."""
