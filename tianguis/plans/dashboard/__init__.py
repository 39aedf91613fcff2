"""National overview dashboard: four charts and a preview of the postal catalogue."""
