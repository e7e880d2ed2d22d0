"""Investment statements and project tracking reports."""
