"""Column expressions: calendar arithmetic, text cleaning, hashing and cutoffs."""
