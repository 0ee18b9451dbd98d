-- uses: payload_verdicts
SELECT l.*, v.* EXCLUDE (payload)
FROM landing_quotes l
JOIN payload_verdicts v ON l.payload IS NOT DISTINCT FROM v.payload
