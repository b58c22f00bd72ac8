-- Per invoice: the run's reporting date and the invoice's calendar year and month.
SELECT invoice_no, dealer_id,
       CAST(last_day(DATE '${as_of}' - INTERVAL 1 MONTH) AS DATE) AS event_date,
       CAST(year(invoice_date) AS INTEGER) AS invoice_year,
       CAST(month(invoice_date) AS INTEGER) AS invoice_month
FROM billing_data
