SELECT account_id, total_inflow, total_outflow, total_transfer FROM stream_account_flows
