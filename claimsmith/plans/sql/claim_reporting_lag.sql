-- Reference result of claim_reporting_lag, over the cleaned-table CTEs.
SELECT * FROM (SELECT CAST(floor((CAST(strftime(CAST(timezone('UTC', c.file_time) AS DATE), '%Y%m%d') AS INTEGER) - CAST(strftime(c.claim_date_clean, '%Y%m%d') AS INTEGER)) / 10000) AS INTEGER) AS lag_years,
  count(*) AS claims, CAST(sum(c.claim_amount_clean) AS DECIMAL(22,2)) AS total_claim_amount
  FROM silver_claims c GROUP BY 1)
