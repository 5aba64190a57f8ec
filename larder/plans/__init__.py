"""The audit facade, report sinks, batch runs and ready-to-run jobs."""
