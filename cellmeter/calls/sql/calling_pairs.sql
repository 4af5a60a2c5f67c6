SELECT msisdn AS src, other_meta['dest_nr'] AS dst, count(*) AS calls
FROM cdr_events
WHERE cdr_type = 'voice' AND src <> '' AND dst <> '' AND src <> dst
GROUP BY ALL
