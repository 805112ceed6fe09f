"""Column expressions shared by the jobs: size and date parsing, unit guesses, display text."""
