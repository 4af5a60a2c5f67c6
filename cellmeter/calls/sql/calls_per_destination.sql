-- The counts among which heavy destinations are sought.
SELECT other_meta['dest_nr'] AS dest_nr, count(*) AS calls
FROM cdr_events
WHERE cdr_type = 'voice' AND dest_nr <> ''
GROUP BY ALL
