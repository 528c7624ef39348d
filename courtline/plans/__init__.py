"""Query catalog over a data folder, the table-writing jobs and their runs."""
