"""Risk signals for fraud monitoring and know-your-customer (KYC) checks."""
