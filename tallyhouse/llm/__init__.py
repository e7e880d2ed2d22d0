"""Text corpus preprocessing for LLM training. Nothing else in the library imports this package."""
