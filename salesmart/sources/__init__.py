"""Where data comes from and goes to: feed files, stored tables, the warehouse, JDBC."""
