"""Logical plans for the banking model: feeds, validation rules, the star schema and KPIs."""
