"""Readers for warehouse tables and storage for job outputs."""
