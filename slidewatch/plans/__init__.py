"""The four stages composed from operators, their chain, and runnable jobs that read
the raw tables from a folder."""
