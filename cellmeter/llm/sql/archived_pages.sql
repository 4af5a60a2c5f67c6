SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INTEGER + 1] FOR i IN range(1, 160, 5)
       ], '') AS payload_digest,
       IF(row_number() OVER copies = 1, 'response', 'revisit') AS record_type,
       IF(row_number() OVER copies = 1, NULL, first_value(page_id) OVER copies) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM pages)
WINDOW copies AS (PARTITION BY payload ORDER BY page_id NULLS LAST)
