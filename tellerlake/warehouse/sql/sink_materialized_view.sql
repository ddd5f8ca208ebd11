SELECT * FROM kpi_transaction_by_month
