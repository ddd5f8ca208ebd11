"""The persistent, incremental pipeline from landing folders to bronze, silver, gold and KPIs."""
