"""Table readers and the seeded dataset generators."""
