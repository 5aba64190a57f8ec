"""The audit's relational operators: group reports, site reports, reconciliation, checks."""
