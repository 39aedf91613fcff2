SELECT request_id, CASE WHEN status = 'ok' AND codigo_act IS NULL THEN 'no_match' ELSE status END AS status,
       codigo_act AS winner, coalesce(votes, 0) AS votes
FROM $validate_requests LEFT JOIN (FROM $activity_ranking WHERE activity_rank = 1) USING (request_id)
