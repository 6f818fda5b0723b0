-- Requests delivered more than once.
SELECT request_id, COUNT(*) AS n_rows, MIN(submitted_at) AS submitted_at
FROM trip_requests GROUP BY request_id HAVING COUNT(*) > 1
