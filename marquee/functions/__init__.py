"""Column expressions shared by the jobs: rating cleaning, years, genres, days and tags."""
