WITH asks AS (FROM search_requests), catchment AS $asked_catchments
FROM $asked_votes
