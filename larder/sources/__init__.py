"""Reading the audit's inputs and turning them into units, membership and thresholds."""
