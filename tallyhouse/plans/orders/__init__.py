"""Work orders and the postings that settle them."""
