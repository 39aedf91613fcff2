WITH asks AS (FROM search_requests)
FROM $asked_catchments
