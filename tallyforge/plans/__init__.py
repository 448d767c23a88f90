"""Composite plans: the ELT run and its stages, incremental maintenance, analytics and diagnostics."""
