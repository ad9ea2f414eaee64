-- Bronze once the next batch has arrived.
SELECT *, false AS in_batch FROM service_requests
UNION ALL BY NAME
SELECT *, true AS in_batch FROM request_batch
