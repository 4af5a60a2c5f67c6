WITH circles AS (
    SELECT *, count(*) OVER (PARTITION BY src) AS numbers FROM {{calling_pairs}} QUALIFY numbers >= 5
)
SELECT a.src AS msisdn_a, b.src AS msisdn_b, count(*) AS shared_numbers,
       count(*) / (a.numbers + b.numbers - count(*)) AS jaccard
FROM circles a JOIN circles b ON a.dst = b.dst AND a.src < b.src
GROUP BY a.src, b.src, a.numbers, b.numbers
HAVING 5 * count(*) >= 2 * (a.numbers + b.numbers - count(*))
