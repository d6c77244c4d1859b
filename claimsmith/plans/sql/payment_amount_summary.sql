-- Reference result of payment_amount_summary, over the cleaned-table CTEs.
SELECT * FROM (SELECT count(*) AS payments, CAST(sum(amount_clean) AS DECIMAL(20,2)) AS total_amount,
  CAST(round(avg(amount_clean), 6) AS DECIMAL(14,6)) AS avg_amount,
  count(*) FILTER (WHERE amount_clean < 0) AS negative_payments, count(*) FILTER (WHERE amount_clean = 0) AS zero_payments FROM silver_payments)
