"""End-to-end pipelines: the dashboard, alarm, threshold and tank-master jobs as lazy plans."""
