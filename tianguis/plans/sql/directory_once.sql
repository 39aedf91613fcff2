-- Each establishment once.
SELECT DISTINCT * FROM $directory_rows
