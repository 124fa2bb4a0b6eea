SELECT DISTINCT request_id, received_at, endpoint, body FROM api_requests
