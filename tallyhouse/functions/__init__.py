"""Expressions shared by the operators and jobs, using only built-in Spark functions."""
