WITH RECURSIVE closes AS (
    SELECT ts::DATE AS rate_date, pair, last(price ORDER BY ts, price) AS close
    FROM {{finite_prices}}
    WHERE price > 0 AND regexp_full_match(pair, '[A-Z]{6}')
    GROUP BY ALL
), links AS (
    SELECT rate_date, pair[:3] AS currency, pair[4:] AS next_currency, close AS worth, 0 AS inverted FROM closes
    UNION ALL
    SELECT rate_date, pair[4:], pair[:3], 1 / close, 1 FROM closes
), valued(rate_date, currency, hops, next_currency, zar_per_unit) USING KEY (rate_date, currency) AS (
    SELECT DISTINCT rate_date, 'ZAR', 0, NULL::VARCHAR, 1::DOUBLE FROM closes
    UNION ALL
    SELECT links.rate_date, links.currency, nearer.hops + 1, links.next_currency, worth * nearer.zar_per_unit
    FROM links
    JOIN valued nearer ON nearer.rate_date = links.rate_date AND nearer.currency = links.next_currency
    ANTI JOIN recurring.valued known ON known.rate_date = links.rate_date AND known.currency = links.currency
    QUALIFY row_number() OVER (PARTITION BY links.rate_date, links.currency ORDER BY links.next_currency, inverted) = 1
)
SELECT * FROM valued WHERE hops > 0
