"""Detection and repair of data quality issues in the directory and catalogue that distort searches."""
