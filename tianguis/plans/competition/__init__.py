"""Competition analysis: nearby rivals, chains and market concentration."""
