"""Plans: the library's queries over a data folder, and the end-to-end jobs that write tables."""
