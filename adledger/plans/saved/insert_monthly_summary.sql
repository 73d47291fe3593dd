-- Append the monthly totals of a period to the summary table, under a label.
INSERT INTO IDENTIFIER(:summary_table)
SELECT :batch_label, month_start, organization_id, event, sum(revenue), sum(event_count)
FROM (SELECT *, trunc(event_date, 'month') AS month_start FROM ledger_history)
WHERE event_date BETWEEN :from_date AND :to_date
GROUP BY month_start, organization_id, event
