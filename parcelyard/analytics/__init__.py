"""Multi-day audits and cost reports, covering issues that a single daily run cannot detect."""
