-- The directory rows found by the standing requests, copies included.
WITH asks AS (FROM search_requests), catchment AS $asked_catchments, winners AS $asked_winners
FROM $asked_hits
