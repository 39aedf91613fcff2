"""Search for businesses and their competitors around a postal code."""
