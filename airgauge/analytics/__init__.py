"""Account, fleet, version and similarity analyses that supplement the published reports."""
