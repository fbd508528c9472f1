"""Where data comes from and goes to: stored tables, topics, JDBC, work folders."""
