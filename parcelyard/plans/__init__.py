"""Jobs that read warehouse tables, apply the operators and write the results."""
