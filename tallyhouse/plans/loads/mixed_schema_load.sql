SELECT *, 0 AS unreadable_cells FROM postings
