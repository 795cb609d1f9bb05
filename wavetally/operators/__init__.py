"""Table operations that take column names as arguments and pass other columns through."""
