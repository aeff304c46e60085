"""Data quality audits: what a load would drop, reject or average without validation, and why."""
