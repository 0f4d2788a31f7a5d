"""Query execution utilities: scratch tables, evaluation barriers and run metrics."""
