"""Readers of the raw tables, the outside-call fetcher, and the sinks."""
