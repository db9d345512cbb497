"""Typed scans of the stored tables, and the sinks that write them."""
