"""Jobs built from the operators: derived tables, reports, quality checks, refreshes."""
