-- Each link in both directions.
WITH pairs AS {{calling_pairs}}
SELECT src, dst FROM pairs INTERSECT SELECT dst, src FROM pairs
