"""Jobs taking (spark, tables_dir): they read the tables, run the operators and write their outputs."""
