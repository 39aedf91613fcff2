-- The winner of each request in "asks" that has one.
SELECT request_id, codigo_act AS winner, votes FROM $asked_votes WHERE activity_rank = 1
