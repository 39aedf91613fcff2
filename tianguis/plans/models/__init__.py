"""Models trained on the directory. Every row is scored; 20% are held out from training."""
