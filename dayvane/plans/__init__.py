"""Jobs that read a source and update stored tables. All jobs are safe to rerun."""
