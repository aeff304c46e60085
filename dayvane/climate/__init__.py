"""Climate analytics datasets for charts and dashboards."""
