-- The Bronze rows that the later layers are made from.
SELECT *, false AS in_batch FROM service_requests
