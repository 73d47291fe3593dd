-- Add a portal's payments of a period to the ledger, under a new name.
INSERT INTO ledger_history (event_date, event, organization_id, advertiser, revenue, event_count)
SELECT transaction_date, 'syndication', content_property, :new_name, total_revenue, article_count
FROM syndication_revenue
WHERE partner_name = :portal AND transaction_date BETWEEN :from_date AND :to_date
