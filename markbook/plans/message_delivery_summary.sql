-- Per message: distinct deliveries, exact copies, first and last delivery, payload bytes.
SELECT message_id, count(DISTINCT received_at) AS deliveries,
       count(*) - count(DISTINCT received_at) AS copies,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       CAST(max(octet_length(body)) AS BIGINT) AS body_bytes
FROM report_requests GROUP BY 1
