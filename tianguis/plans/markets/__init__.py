"""Market analysis: market sizing, gap analysis and site selection."""
