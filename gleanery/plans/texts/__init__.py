"""Word counts of books and documents, and merging of partial counts."""
