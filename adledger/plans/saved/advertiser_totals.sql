-- Ledger totals per advertiser and deal type over a period, leaving out one advertiser.
SELECT
    advertiser,
    ad_deal_type,
    count(*) AS ledger_rows,
    CAST(sum(revenue) AS DECIMAL(28, 9)) AS revenue,
    sum(event_count) AS event_count
FROM ledger_history
WHERE event_date BETWEEN :from_date AND :to_date
  AND advertiser != :skip_advertiser
GROUP BY advertiser, ad_deal_type
